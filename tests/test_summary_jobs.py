"""Summaries over several columns, batches or feeds, counted again in plain Python from the dictionaries."""

import os
from collections import Counter, defaultdict

import pytest

from ontograde.plans import jobs, report_jobs
from ontograde.plans.jobs import EXAMPLE_BATCH, FEEDS, SPECIMEN, VISIT, Tables


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


class Graded:
    """Dictionary rows of all batches of a feed with their winners and grades."""

    def __init__(self, t, feed):
        self.rows = t.dictionary(None, feed).collect()
        totals = defaultdict(Counter)
        for r in self.rows:
            totals[r.ts, r.field_name][r.ontology_uri] += r.frequency
        # The most rows win; among equals the first ontology.
        self.dominant = {key: min(found, key=lambda uri: (-found[uri], uri)) for key, found in totals.items()}
        self.valid = [r for r in self.rows if r.preferred_type == "PREF" and r.field_value == r.preferred_label
                      and self.dominant[r.ts, r.field_name] == r.ontology_uri]

    def winners(self, batch):
        return {field: uri for (ts, field), uri in self.dominant.items() if ts == batch}


@pytest.fixture(scope="module")
def graded(spark, tables):
    t = Tables(spark, tables)
    return {feed: Graded(t, feed) for feed in FEEDS}


def test_scorecard(spark, tables, graded):
    g = graded[SPECIMEN]
    sizes = Counter(r[0] for r in Tables(spark, tables).feed().select("processing_dttm").collect())
    want = set()
    for ts, size in sizes.items():
        rows = [r for r in g.rows if r.ts == ts]
        valid = [r for r in g.valid if r.ts == ts]
        matched, all_rows = len({r.field_name for r in rows}), sum(r.frequency for r in rows)
        valid_rows = sum(r.frequency for r in valid)
        want.add((ts, size, 12, matched, 12 - matched, len(rows), len(valid), len(rows) - len(valid), valid_rows,
                  all_rows - valid_rows, valid_rows / all_rows if all_rows else None))
    assert {tuple(r) for r in report_jobs.feed_quality_scorecard(spark, tables).collect()} == want


def test_ontology_coverage(spark, tables, graded):
    dominated, matched, valid = Counter(), Counter(), Counter()
    for g in graded.values():
        dominated.update(g.winners(EXAMPLE_BATCH).values())
        for counts, rows in ((matched, g.rows), (valid, g.valid)):
            for r in rows:
                counts[r.ontology_uri] += r.frequency * (r.ts == EXAMPLE_BATCH)
    names = {r.ontology_uri: r.ontology_name for r in Tables(spark, tables).table("ontology_catalog").collect()}
    want = {(uri, "" if name in (None, "[]") else name, dominated[uri], matched[uri], valid[uri])
            for uri, name in names.items()}
    assert {tuple(r) for r in report_jobs.ontology_coverage_summary(spark, tables).collect()} == want


def test_columns_of_two_feeds_with_one_meaning(spark, tables, graded):
    specimen, visit = (graded[feed].winners(EXAMPLE_BATCH) for feed in (SPECIMEN, VISIT))
    want = {(a, b, uri) for a, uri in specimen.items() for b, other in visit.items() if uri == other}
    got = report_jobs.cross_feed_column_alignment(spark, tables).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def test_names_against_values(spark, tables, graded):
    names = {r.field_name: r.ontology_uri for r in jobs.schema_dictionary(spark, tables).collect()
             if r.feed_name == SPECIMEN}
    values = graded[SPECIMEN].winners(EXAMPLE_BATCH)
    want = {(f, names.get(f), values.get(f), f in names and names[f] == values.get(f)) for f in names.keys() | values}
    assert {tuple(r) for r in report_jobs.schema_instance_agreement(spark, tables).collect()} == want


def test_values_valid_in_any_batch_are_not_partial(spark, tables, graded):
    g = graded[SPECIMEN]
    known = {(r.field_name, r.field_value) for r in g.valid}
    want = {(r.field_name, r.field_value, r.frequency, r.ts) for r in g.rows
            if r.ts == EXAMPLE_BATCH and (r.field_name, r.field_value) not in known}
    assert {tuple(r) for r in jobs.partial_match_against_history(spark, tables).collect()} == want


def test_vocabulary_against_cached_answers(spark, tables, graded):
    ours = {(r.field_name, r.field_value): r for r in graded[SPECIMEN].rows if r.ts == EXAMPLE_BATCH}
    cached = {(r.field_name, r.field_value): r for r in report_jobs.profile_from_responses(spark, tables).collect()}
    want = set()
    for key in ours.keys() | cached.keys():
        a, b = ours.get(key), cached.get(key)
        if a and b and all(a[c] == b[c] for c in ("ontology_uri", "preferred_type", "preferred_label")):
            continue
        want.add((*key, (a or b).frequency, a and a.ontology_uri, a and a.preferred_label,
                  b and b.ontology_uri, b and b.preferred_label))
    assert {tuple(r) for r in report_jobs.route_disagreement(spark, tables).collect()} == want


def test_estimates_from_samples(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = {r.field_name: r for r in report_jobs.column_semantic_coverage(spark, tables).collect()}
    columns_wanted = {f for f, r in exact.items() if r.nonblank_rows >= 1000}
    for target, most in ((40000, 1e-9), (500, 0.1)):
        got = {r.field_name: r.estimated_coverage for r in
               report_jobs.approx_column_coverage(spark, tables, sample_target=target).collect()}
        assert columns_wanted and got.keys() == columns_wanted
        assert all(abs(got[f] - exact[f].coverage) <= most for f in got)
    totals = {(r.field_name, r.ontology_uri): r.total_sum for r in jobs.ontology_totals(spark, tables).collect()}
    for r in report_jobs.sampled_dominant_ontology(spark, tables, fraction=0.5).collect():
        winner = max(total for (field, _), total in totals.items() if field == r.field_name)
        if winner >= 1000:
            assert totals[r.field_name, r.ontology_uri] >= 0.8 * winner
            assert abs(r.estimated_total - totals[r.field_name, r.ontology_uri]) <= 0.15 * winner
