"""Ordinary text that looks a little like secrets or page furniture. All texts and keys are made up for the tests."""

import random
import string

from ontograde.llm import decontamination, licenses, quality, secret_scan

NAMES = [
    "https://en.wikipedia.org/wiki/Battle_of_Jutland_1916_British_fleet",
    "/usr/share/doc/packages/Release_Notes_2024/Chapter-12_Overview.html",
    "org.example.factory.AbstractTransactionalConnectionFactory2Tests",
    "https://news.example.com/2024/03/15/Why-Rivers-Bend-And-Lakes-Stay-In-Place",
    "docs/guides/Getting_Started_With_Version_3/Installing_On_Linux-x86_64",
]


def test_addresses_paths_and_class_names_are_no_secrets(spark):
    rows = spark.createDataFrame([(i, f"See {name} for more.") for i, name in enumerate(NAMES)], "doc_id int, text string")
    assert [r.text for r in secret_scan.redact(rows).orderBy("doc_id").collect()] == [f"See {n} for more." for n in NAMES]


def test_nearly_all_random_keys_are_found(spark):
    rng = random.Random(11)
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=40)) for alphabet in (letters, letters + "+/", letters + "-_") for _ in range(400)]
    rows = spark.createDataFrame([(f"use {key} now",) for key in keys], "text string")
    found = secret_scan.find_secrets(rows).where("size(secrets) > 0").count()
    assert found >= 0.985 * len(keys)


def test_clean_texts_keep_headings_lists_and_mentions_of_policies(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))
    prose = " ".join(f"{words(9).capitalize()}." for _ in range(30))
    items = "\n".join(f"- {words(6)}" for _ in range(12))
    texts = [
        f"{prose} It also changed its privacy policy.",
        f"# Rivers of the north\n\n{prose}\n\n## Lakes\n\nMore of them.",
        items,
        f"{prose}\nPrivacy Policy and Terms of Use.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = quality.text_quality(rows).orderBy("doc_id").collect()
    wanted = [t.replace("\n\n", "\n") for t in texts[:3]] + [prose]
    assert [r.clean_text for r in found] == wanted
    assert [r.kept for r in found] == [True] * 4


def test_quoted_items_are_found(spark):
    item = "which of these seven rivers is longest?"
    docs = [f'They asked "{item}" and left.', f"({item[:-1]}), said one", f"**{item}**", "which of these seven lakes is deepest?"]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string")
    items = spark.createDataFrame([(1, item), (2, "?!")], "item_id int, text string")
    assert {r.doc_id for r in decontamination.contained_items(rows, items).collect()} == {0, 1, 2}


def test_versions_of_a_license_are_told_apart(spark):
    header = ("# This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
              "Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n"
              "# (at your option) any later version.\n")
    wanted = {"GPL-3.0-or-later": ("program", ":", "", ",", "3"), "GPL-2.0-or-later": ("program", ";", "", ";", "2"),
              "AGPL-3.0-or-later": ("program", ":", "Affero ", ",", "3"), "LGPL-3.0-or-later": ("program", ":", "Lesser ", ",", "3"),
              "LGPL-2.1-or-later": ("library", ";", "Lesser ", ";", "2.1")}
    rows = spark.createDataFrame([(name, header.format(*parts)) for name, parts in wanted.items()], "doc_id string, text string")
    assert [(r.doc_id, r.license) for r in licenses.license_notices(rows).orderBy("doc_id").collect()] == [(n, n) for n in sorted(wanted)]
