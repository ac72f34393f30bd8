"""Corpus operators against brute force, exact round trips and odd rows. All texts, numbers, keys and
credentials here are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ontograde.llm import bpe, decontamination, html_text, licenses, pseudonyms, quality
from ontograde.llm import secret_scan, sharding, simhash, warc
from ontograde.llm.shingles import WORD, shingles_of

ODD = [(1, "", "x"), (2, None, None), (3, " \n\t ", "x"), (4, "word " * 30000, "x"), (5, "One. é 🙂", "y"),
       (5, "One. é 🙂", "y"), (None, "no id", "x")]
COLUMNS = "doc_id long, text string, slot string"


def prose(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, COLUMNS)


def test_odd_rows_and_empty_tables_give_results(spark, odd):
    items = spark.createDataFrame([(1, None), (2, "a b")], "item_id int, text string")
    for docs, rows in ((odd, len(ODD)), (odd.limit(0), 0)):
        assert quality.text_quality(docs).count() == rows
        assert secret_scan.redact(docs).count() == rows
        assert pseudonyms.pseudonymise(docs, "k").count() == rows
        assert simhash.near_duplicates(docs).count() == rows
        assert sharding.assign_shards(docs, ["doc_id"], 3).count() == rows
        assert decontamination.contained_items(docs, items).count() == 0
        assert decontamination.without_items(docs, items).collect() == docs.collect()
        assert licenses.license_notices(docs).count() == 0
        assert html_text.extract_text(docs, "text", "slot").columns == ["doc_id", "text", "slot"]


def test_shards_are_even_gapless_and_move_few_rows(spark):
    rows = spark.range(5003)
    now = {r.id: r for r in sharding.assign_shards(rows, ["id"], 16).collect()}
    sizes = Counter(r.shard for r in now.values())
    assert len(now) == 5003 and len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert len({(r.shard, r.slot) for r in now.values()}) == 5003
    assert all(r.slot < sizes[r.shard] for r in now.values())
    then = sharding.assign_shards(rows, ["id"], 17).collect()
    assert sum(r.shard != now[r.id].shard for r in then) < 0.3 * 5003


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(0, 40)) for _ in range(40)]
    for text in list(texts):
        words = text.split() + ["end"]
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), text.upper()]
    prints = [simhash.fingerprint(t, 3) for t in texts]
    for distance in (1, 2, 3):
        group = list(range(len(texts)))
        for _ in group:
            for i, a in enumerate(prints):
                group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = simhash.near_duplicates(docs, shingle_words=3, max_distance=distance).collect()
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    kept = simhash.keep_one_of_each(docs.union(docs), shingle_words=3, max_distance=3)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_contained_items_match_brute_force(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.randint(1, 60))) for i in range(30)]
    docs = []
    for i in range(120):
        words = rng.choice(items)[1].split()
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "other"
        docs.append((i, f"{prose(rng, rng.randint(0, 300))} {' '.join(words)}\n{prose(rng, 5)}"))
    docs.append((999, items[0][1].upper()))
    want = set()
    for doc, text in docs:
        held = shingles_of(text, 5)
        want |= {(doc, item) for item, t in items if 5 * len(shingles_of(t, 5) & held) >= 4 * len(shingles_of(t, 5))}
    tables = (spark.createDataFrame(docs, "doc_id long, text string"),
              spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(*tables).collect()} == want
    clean = {r.doc_id for r in decontamination.without_items(*tables).collect()}
    assert clean == {d for d, _ in docs} - {d for d, _ in want}


def test_known_secrets_match_plain_patterns_and_random_strings_are_found(spark):
    rng = random.Random(6)
    parts = ["token", "=", "secret:", "api_key='", "é", "abcdefgh", "\n", "AKIA" + "Q7" * 8, "0a" * 17]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(60)]
    assign = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)

    def plain(text):
        found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 8]
        for rank, kind, form, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
            found += [(m.start(), rank, m.end(), kind) for m in re.finditer(form, text) if len(m[0]) >= least]
        return sorted(found)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(docs).collect():
        assert [tuple(s) for s in row.secrets if s.kind != "entropy"] == plain(row.text)
    key = "".join(rng.sample("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 40))
    rows = spark.createDataFrame([(0, f"see {key} here"), (1, "id 123e4567-e89b-12d3-a456-426614174000"),
                                  (2, f"see example{key} here")], "doc_id long, text string")
    assert [r.text for r in secret_scan.redact(rows).orderBy("doc_id").collect()] == [
        "see [SECRET] here", "id 123e4567-e89b-12d3-a456-426614174000", f"see example{key} here"]


def test_random_keys_in_one_letter_case_and_beside_known_forms_are_found(spark):
    # Made up for the test.
    small, digits = "abcdefghijklmnopqrstuvwxyz", "234567"
    key = "".join(random.Random(10).choices(small + digits, k=52))
    seed = "".join(random.Random(11).choices(small.upper() + digits, k=32))
    short = "".join(random.Random(12).choices("0123456789abcdef", k=25))
    mixed = "".join(random.Random(13).sample(small + small.upper() + digits, 40))
    texts = [f"see {key} here", f"see {seed} here", f"see {short} here", f"see {'AKIA' + 'Q7' * 8}/{mixed} here",
             "see internationalization2020 here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in secret_scan.redact(rows).orderBy("doc_id").collect()] == ["see [SECRET] here"] * 4 + texts[4:]


def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(spark):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, own = tokenizers.Tokenizer.from_file(path), bpe.Tokenizer.from_file(path)
    rng = random.Random(7)
    parts = [*"abc é日🙂!?01 \n\t\x1c\x85", "'ll", "  ", "<|endoftext|>", "theory"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 3, 40, 900]))) for _ in range(300)]
    texts += ["a" * 5000, "".join(rng.choices("abcdeé", k=20000))]
    for text in texts:
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert own.decode(packed) == text
    columns = bpe.TokenColumns(spark, path)
    docs = spark.createDataFrame([(t,) for t in [*texts[:50], None]], "text string")
    assert docs.where(columns.decode(columns.encode(F.col("text"))) != F.coalesce("text", F.lit(""))).count() == 0
    coded = docs.withColumn("coded", columns.round_trip(F.col("text")))
    same = (F.col("coded.text") == F.coalesce("text", F.lit(""))) & (
        F.col("coded.ids") == columns.encode(F.col("text")))
    assert coded.where(same).count() == 51


def test_license_notices_are_found_anywhere_once_each(spark):
    rng = random.Random(8)
    docs = [(i, f"{prose(rng, rng.randint(0, 200))}\n{text}\n{prose(rng, 30)}")
            for i, (_, text) in enumerate(licenses.NOTICES)] + [(99, prose(rng, 500))]
    found = licenses.license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.template) for r in found if r.containment == 1} >= {(i, i) for i in range(len(docs) - 1)}
    assert {(r.doc_id, r.license) for r in found} == {(i, n) for i, (n, _) in enumerate(licenses.NOTICES)}


def test_license_notices_are_found_in_comments_and_without_full_stops(spark):
    docs = []
    for i in (1, 6, 8):
        header = re.sub(r"((?:\S+ ){9})", r"\1\n# ", licenses.NOTICES[i][1])
        docs.append((i, f"#!/bin/sh\n# -- Tool --\n# {header}\n"))
    docs += [(2, "a b - Released under the MIT License"), (14, "one - two. (c) Someone, all rights reserved - three")]
    found = licenses.license_notices(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.template, r.first_word, r.containment) for r in found) == [
        (1, 1, 6, 1), (2, 2, 3, 1), (6, 6, 6, 1), (8, 8, 6, 1), (14, 14, 5, 1)]


def test_archives_round_trip_and_damage_shows(spark, scratch):
    pages = [(3, "http://a.example/1 2", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "z" * 17_000_000),
             (6, "u", "é\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    got = {r.record_key: (r.record_type, r.refers_to, r.payload_bytes, r.intact)
           for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert got == {"1": ("response", None, 4, True), "3": ("revisit", "1", 4, True), "2": ("response", None, 0, True),
                   "4": ("revisit", "2", 0, True), "5": ("response", None, 17_000_000, True),
                   "6": ("response", None, 6, True)}
    archive = warc.record("1", "u", b"first", None, "now") + warc.record("2", "u", b"second", None, "now")
    assert [r[-1] for r in warc.read_archive(archive)] == [True, True]
    assert [(r[0], r[-1]) for r in warc.read_archive(archive[:-30])] == [("1", True), (None, False)]


def test_pseudonyms_keep_formats_link_values_and_are_one_to_one(spark):
    texts = ["card 4111 1111 1111 1111 or 4111111111111111", "4111111111111112 is no card", "on 2000-02-29 and 29.02.2000",
             "at 10.20.30.40 not 300.1.1.1", "mail a.b@mail.example.com, call (545) 555-3625", "number 123-45-6789"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect()]
    spaced, solid = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}) or (\d{16})", new[0]).groups()
    assert spaced.replace(" ", "") == solid != "4111111111111111"
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(solid))) % 10 == 0
    assert new[1] == texts[1] and new[3].endswith("not 300.1.1.1") and new[3] != texts[3]
    iso, dotted = re.fullmatch(r"on (2000-\d\d-\d\d) and (\d\d\.\d\d\.2000)", new[2]).groups()
    assert iso.split("-") == dotted.split(".")[::-1]
    assert re.fullmatch(r"mail user-\w{16}@pseudonym\.invalid, call \([2-9]\d\d\) [2-9]\d\d-\d{4}", new[4])
    assert re.fullmatch(r"number \d{3}-\d\d-\d{4}", new[5]) and new[5] != texts[5]
    for a, b in ((5, 73), (6, 61)):
        moved = pseudonyms.permute(F.col("id"), F.lit(a).cast("long"), F.lit(b).cast("long"), "k", "date")
        assert {r[0] for r in spark.range(a * b).select(moved).collect()} == set(range(a * b))


def test_phone_numbers_of_all_countries_are_replaced(spark):
    # Made up for the test.
    texts = ["+33 1 23 45 67 89", "+49 30 12345678", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+1 (045) 555-3625",
             "+1 (545) 155-3625", "+1 (545) 555-3625", "+15455553625", "+352 27 12 34 56", "+49 (30) 1234 / 5678"]
    rows = spark.createDataFrame([(i, f"call {t}, 2020") for i, t in enumerate(texts)], "doc_id long, text string")
    found = pseudonyms.pseudonymise(rows, "k").orderBy("doc_id").collect()
    new = [re.fullmatch("call (.*), 2020", r.text)[1] for r in found]
    for old, now in zip(texts, new, strict=True):
        assert old != now and re.sub(r"\d", "0", old) == re.sub(r"\d", "0", now) and old[:2] == now[:2]
    digits = [re.sub(r"\(0\)|\D", "", t) for t in new]
    assert digits[2] == digits[3] and digits[6] == digits[7] and digits[1] == digits[9] and "(0)" in new[3]
    assert digits[4][1] in "01" and digits[5][4] in "01" and all(r.n_replaced == {"phone": 1} for r in found)
    plain = spark.createDataFrame([("+33 1 23 45 67 89 2020 or +250 and 1+2345678901",)], "text string")
    assert pseudonyms.pseudonymise(plain, "k").first().text.endswith(" 2020 or +250 and 1+2345678901")


def test_quality_counts_match_plain_python_and_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = {r.doc_id: r for r in quality.text_quality(docs).collect()}
    for row in found.values():
        words = WORD.findall(row.text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        repeats = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in row.text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeats))
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()
    judged = [(found[r.doc_id].kept, r.quality == 1) for r in labels if not found[r.doc_id].base_failed]
    assert sum(kept == good for kept, good in judged) >= 0.98 * len(judged)


def test_sentences_may_run_over_lines_and_end_in_any_script(spark):
    rng = random.Random(9)
    sentence = re.sub(r"((?:\S+ ){7})", r"\1\n", prose(rng, 80)).replace(" \n", "\n")
    texts = [f"{sentence}{mark}" for mark in (".", "।", "؟", "።", "။")] + [sentence, f"{sentence}.\n \nHome\nAbout us"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = quality.text_quality(rows).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True] * 5 + [False, True]
    assert [r.clean_text for r in found] == [*texts[:5], "", texts[0]]


def test_article_text_is_told_from_what_stands_around_it(spark):
    tree = html_text.train(spark)
    page = """<body class=has-sidebar><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We
    use cookies to measure visits to this site.</div><main><h1>Title</h1><p>First &amp; <b>bold<br>text.<p>Short.<div
    class="ad">Buy now.</div><section id=comments><p>A long reader comment that reads like an article.</p></section>
    </main><aside><p>Related story text</p></aside><script>var x="<p>no</p>";</script><footer>(c) Site</footer>"""
    assert html_text.main_text(page, tree) == "Title\nFirst & bold text.\nShort."
    judged = [(html_text.main_text(html, tree).split("\n"), article) for html, article in html_text.example_pages()]
    assert sum(set(found) == article for found, article in judged) >= 0.95 * len(judged)
    assert [html_text.main_text(x, tree) for x in (None, "", "<script>x", "<p>plain")] == ["", "", "", "plain"]


def test_silent_elements_end_where_they_should():
    texts = lambda html: [block[0] for block in html_text.blocks(html)]
    assert texts("<head><title>T</title><body><article>Text <svg class='i'/>goes <svg/>on.</article>") == ["Text goes on."]
    assert texts("<p>Half: <math><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>\\frac</annotation></math>.") == ["Half: 1 2."]
    assert texts("<button>Open<p>One<button>no</button><p>Two<iframe src=x><p>Three") == ["Open", "One", "Two", "Three"]
    assert texts("<p>A<svg>no<svg>no</svg>no</svg>B<object>no<select>no</object>C<select/>D") == ["AB", "C", "D"]
    assert texts("<title>About <script></title><p>A<script src='x'/>B<style>p {}") == ["A", "B"]
    assert len(texts("<button>x<iframe>" * 20000)) == 20000
