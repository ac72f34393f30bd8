"""Jobs over the shared sf0.001 tables, checked against plain-Python or exact computations."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ontograde.operators import columns, dominance
from ontograde.plans import report_jobs
from ontograde.plans.jobs import Tables


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dominant_drift_against_batch_by_batch(spark, tables):
    t = Tables(spark, tables)
    dom = {(r.ts, r.field_name): r.ontology_uri
           for r in dominance.dominant_ontology(t.dictionary(None)).collect()}
    batches = columns.batch_ids(t.feed())
    fields = {f for _, f in dom}
    want = set()
    for prev, cur in zip(batches, batches[1:]):
        for f in fields:
            a, b = dom.get((cur, f)), dom.get((prev, f))
            if (a is not None or b is not None) and a != b:
                want.add((f, cur, prev, a, b))
    got = {tuple(r) for r in report_jobs.dominant_ontology_drift(spark, tables).collect()}
    assert got == want


def test_estimates_within_their_bounds(spark, tables):
    t = Tables(spark, tables)
    cells = [(r.field_name, r.field_value) for r in columns.value_cells(t.feed()).collect()]
    distinct = Counter(f for f, v in set(cells) if v is not None)
    for r in report_jobs.approx_distinct_values_per_column(spark, tables).collect():
        if r.feed_name == "specimen_valid":
            assert abs(r.estimated_distinct - distinct[r.field_name]) <= 0.05 * distinct[r.field_name]
    nonblank = [(f, v) for f, v in cells if v]
    n = Counter(f for f, _ in nonblank)
    exact = Counter(nonblank)
    got = {(r.field_name, r.field_value): r.estimated_count
           for r in report_jobs.approx_heavy_values(spark, tables).collect()}
    for (f, v), c in exact.items():
        if c >= 0.01 * n[f]:
            assert (f, v) in got
    for (f, v), c in got.items():
        assert exact[(f, v)] >= 0.005 * n[f]
        assert abs(c - exact[(f, v)]) <= 0.001 * n[f]
    assert ("subject_code", "SBJ-0000000") in got


def test_concept_groups_against_union_find(spark, tables):
    from ontograde.operators.vocabulary import vocabulary_phrases

    phrases = vocabulary_phrases(Tables(spark, tables).table("concept_terms")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_text = {}
    for p in phrases:
        find(p.class_uri)
        if p.tokens_text in by_text:
            a, b = find(p.class_uri), find(by_text[p.tokens_text])
            parent[max(a, b)] = min(a, b)
        else:
            by_text[p.tokens_text] = p.class_uri
    members = Counter(find(c) for c in parent)
    want = {(c, find(c), members[find(c)]) for c in parent if members[find(c)] >= 2}
    got = {tuple(r) for r in report_jobs.shared_phrase_concept_groups(spark, tables).collect()}
    assert got == want


def test_row_status_cells_add_up(spark, tables):
    rows = report_jobs.row_match_status(spark, tables).collect()
    batch_rows = Tables(spark, tables).batch("1772935200000").count()
    assert len(rows) == batch_rows
    assert all(r.valid_cells + r.partial_cells + r.unmatched_cells + r.blank_cells == 12
               for r in rows)
    assert sum(r.valid_cells for r in rows) == report_jobs.column_semantic_coverage(
        spark, tables).agg(F.sum("valid_rows")).first()[0]
