from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

import brute
from fixtures import concept_rows, concepts, items, ontologies
from ontograde.operators.columns import value_frequencies
from ontograde.operators.vocabulary import (
    Vocabulary, annotate, annotate_hits, ontology_scores, term_ontology_scores, vocabulary_phrases,
)

# Made-up texts: phrases inside longer text, case and punctuation, overlaps, odd rows.
TEXTS = [
    "red", "Red", "RED bolt", "red bolt", "small widget", "Small  Widget!", "a small widget gear",
    "navy", "Navy-blue gizmo", "retail price", "retail-price list", "price", "big", "LARGE big",
    "", "   ", "!!!", "zzz", "it's", "car automobile", "PROMO promotion", "brand make marque",
    "small", "widget widget widget", "sm all", "réd bolt", "bolt\tred\nplate",
    "the retail price of a small widget is big",
]


def test_phrases_match_rule(spark):
    got = sorted(tuple(r) for r in vocabulary_phrases(concepts(spark)).collect())
    want = sorted((c, o, m, p, " ".join(t), len(t)) for c, o, m, p, t in brute.phrases(concept_rows()))
    assert got == want


def _terms(spark, texts):
    return spark.createDataFrame([(t,) for t in set(texts)], "term string")


def test_hits_scores_and_best_match_brute_force(spark):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    phrases = brute.phrases(concept_rows())
    terms = _terms(spark, TEXTS)
    hits = annotate_hits(terms, "term", ["term"], vocab)
    got_hits = sorted(tuple(r) for r in hits.collect())
    want_hits = sorted((t, *h) for t in set(TEXTS) for h in brute.hits(t, phrases))
    assert got_hits == want_hits
    got_scores = sorted(tuple(r) for r in term_ontology_scores(hits, ["term"]).collect())
    want_scores = sorted((t, o, s) for t in set(TEXTS) for o, s in brute.scores(t, phrases).items())
    assert got_scores == want_scores
    got_best = sorted(tuple(r) for r in annotate(terms, "term", ["term"], vocab).collect())
    want_best = sorted((t, *b) for t in set(TEXTS) if (b := brute.best(t, phrases)))
    assert got_best == want_best


def test_examples_from_the_rule(spark):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    best = {r.term: r for r in annotate(_terms(spark, ["small widget", "red bolt"]), "term",
                                        ["term"], vocab).collect()}
    assert best["small widget"].score == 26
    assert best["small widget"].matched_text == "small widget"
    assert best["red bolt"].ontology_uri == "urn:onto:colour"
    assert best["red bolt"].matched_text == "red"


WORDS = ["red", "bolt", "small", "widget", "retail", "price", "big", "navy", "x", "Gear", "cog"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join),
                min_size=1, max_size=8))
def test_best_annotation_property(spark, texts):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    phrases = brute.phrases(concept_rows())
    got = sorted(tuple(r) for r in annotate(_terms(spark, texts), "term", ["term"], vocab).collect())
    want = sorted((t, *b) for t in set(texts) if (b := brute.best(t, phrases)))
    assert got == want


def test_large_vocabulary_path_without_broadcast(spark):
    vocab = Vocabulary(concepts(spark), ontologies(spark), max_broadcast_bytes=1)
    assert not vocab.small
    phrases = brute.phrases(concept_rows())
    got = sorted(tuple(r) for r in annotate(_terms(spark, TEXTS), "term", ["term"], vocab).collect())
    want = sorted((t, *b) for t in set(TEXTS) if (b := brute.best(t, phrases)))
    assert got == want


def test_plan_has_no_cartesian_product_or_python(spark):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    plan = annotate(_terms(spark, TEXTS), "term", ["term"], vocab)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_are_not_sorted_with_each_of_their_hits(spark):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    plan = _plan(annotate(_terms(spark, TEXTS), "term", ["term"], vocab))
    grouped = [line for line in plan.splitlines() if "Aggregate(key=[" in line and "ontology_uri" in line]
    assert grouped and not any("term#" in line for line in grouped)


def test_scores_are_added_up_without_the_texts(spark):
    phrases = brute.phrases(concept_rows())
    for limit in (1, 1 << 20):
        vocab = Vocabulary(concepts(spark), ontologies(spark), max_broadcast_bytes=limit)
        scores = ontology_scores(_terms(spark, TEXTS), "term", ["term"], vocab)
        want = sorted((t, o, s) for t in set(TEXTS) for o, s in brute.scores(t, phrases).items())
        assert sorted(tuple(r) for r in scores.collect()) == want
        grouped = [x for x in _plan(scores).splitlines() if "Aggregate(key" in x and "sum(weight" in x]
        assert grouped and not any("term#" in line for line in grouped)


def test_bucketed_vocabulary_is_not_shuffled(spark, scratch):
    vocab = Vocabulary(concepts(spark), ontologies(spark), max_broadcast_bytes=1)
    phrases = brute.phrases(concept_rows())
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{scratch}'")
    vocab.keep_in_buckets("bucketed")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hits = annotate_hits(_terms(spark, TEXTS), "term", ["term"], vocab)
        got, plan = sorted(tuple(r) for r in hits.collect()), _plan(hits)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert got == sorted((t, *h) for t in set(TEXTS) for h in brute.hits(t, phrases))
    scans = [line for line in plan.splitlines() if "Bucketed: true" in line]
    assert len({line.split("bucketed.")[1].split("[")[0] for line in scans}) == 2
    for name in ("phrases", "first_tokens"):
        above = plan[:plan.index(f"bucketed.{name}")].splitlines()[::-1]
        depth = next(line.index("FileScan") for line in plan.splitlines() if f"bucketed.{name}" in line)
        for line in above[1:]:
            at = len(line) - len(line.lstrip(" :+-"))
            if at < depth:
                assert "Exchange" not in line
                depth = at
            if "SortMergeJoin" in line or "HashJoin" in line:
                break


def test_long_texts_take_time_in_proportion_without_a_broadcast(spark):
    """Moves per text what it has of phrase starts, each with a few tokens, whatever its length."""
    vocab = Vocabulary(concepts(spark), ontologies(spark), max_broadcast_bytes=1)
    text = "so much more text about nothing " * 4000 + "a small widget"
    rows = spark.createDataFrame([(text,), (f"{text} {text}",)], "term string")
    best = {len(r.term): (r.ontology_uri, r.score) for r in annotate(rows, "term", ["term"], vocab).collect()}
    assert best == {len(text): ("urn:onto:hardware", 26), 2 * len(text) + 1: ("urn:onto:hardware", 52)}


def test_first_words_never_hide_a_match(spark):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    phrases = brute.phrases(concept_rows())
    terms = _terms(spark, TEXTS).withColumn("may", vocab.first_words.may_match(F.col("term"))).collect()
    assert all(r.may for r in terms if brute.hits(r.term, phrases))
    assert not any(r.may for r in terms if r.term in ("", "   ", "!!!", "zzz", "it's"))


def test_version_tells_vocabularies_apart(spark):
    same = Vocabulary(concepts(spark, duplicate_first=False).orderBy("pref_label"), ontologies(spark))
    assert Vocabulary(concepts(spark), ontologies(spark)).version == same.version
    fewer = concepts(spark).where("pref_label != 'red'")
    assert Vocabulary(fewer, ontologies(spark)).version != same.version


def test_cells_without_a_word_that_starts_a_phrase_are_not_counted(spark):
    feed = items(spark)
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    counted = value_frequencies(feed, nonblank=True, cells=vocab.relevant_cells(feed))
    assert 0 < counted.count() < value_frequencies(feed, nonblank=True).count()
    assert counted.where("field_name = 'sku'").count() == 0


def test_texts_join_their_annotation_in_partitions_that_are_never_merged(spark):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    best = annotate(_terms(spark, TEXTS), "term", ["term"], vocab)
    assert best.count() > 0
    dealt = [line for line in _plan(best).splitlines() if "hashpartitioning(__high" in line]
    assert any("REPARTITION_BY_NUM" in line for line in dealt)


def test_number_columns_are_read_only_for_phrases_that_start_with_a_number(spark):
    feed = spark.createDataFrame([(5, "red", "b0")], "code long, shade string, processing_dttm string")
    words = concepts(spark)
    assert Vocabulary(words, ontologies(spark)).relevant_columns(feed) == ["shade"]
    numbered = Vocabulary(words.withColumn("pref_label", F.lit("5 star")), ontologies(spark))
    assert numbered.relevant_columns(feed) == ["code", "shade"]


def test_cells_of_repeating_columns_are_counted_before_they_are_looked_at(spark):
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    feed = spark.range(100).select(
        F.lit("zzz").alias("status"), F.concat(F.lit("zzz "), F.col("id")).alias("note"),
        F.lit("1").alias("processing_dttm"))
    counted = value_frequencies(feed, nonblank=True, cells=vocab.relevant_cells(feed))
    assert [(r.field_name, r.frequency) for r in counted.collect()] == [("status", 100)]
