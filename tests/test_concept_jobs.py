from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fixtures import concepts, ontologies
from ontograde.operators.vocabulary import Vocabulary, annotate
from ontograde.plans import concept_jobs, jobs


def test_withdrawal_equals_annotating_without_the_ontology(spark):
    values = [("shade", "red bolt", 5), ("shade", "red", 4), ("shade", "navy gear", 3), ("shade", "cog", 6),
              ("grade", "SMALL", 2), ("grade", "big widget", 2), ("grade", "zzz", 9), ("note", "zzz", 1)]
    rows = spark.createDataFrame(values, "field_name string, field_value string, frequency long")

    def owners(vocabulary):
        found = annotate(rows, "field_value", ["field_value"], Vocabulary(vocabulary, ontologies(spark)))
        return {r.field_value: r.ontology_uri for r in found.collect()}

    def dominant(owner, name):
        totals = Counter()
        for field, value, n in values:
            if field == name and value in owner:
                totals[owner[value]] += n
        return min(totals, key=lambda uri: (-totals[uri], uri)) if totals else None

    everything = owners(concepts(spark))
    want = set()
    for uri in set(everything.values()):
        without = owners(concepts(spark).where(F.col("ontology_uri") != uri))
        for name in {field for field, value, _ in values if everything.get(value) == uri}:
            held = [(v, n) for f, v, n in values if f == name and everything.get(v) == uri]
            want.add((name, uri, sum(n for _, n in held), sum(n for v, n in held if v not in without),
                      dominant(everything, name), dominant(without, name)))
    got = concept_jobs.withdrawal_impact(rows, ["field_name"], Vocabulary(concepts(spark), ontologies(spark)))
    columns = ["field_name", "ontology_uri", "explained_rows", "lost_rows", "dominant_before", "dominant_after"]
    assert len(want) > 3
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(want)


def test_cache_coverage_counts_keys_by_when_they_were_answered(spark):
    requests = spark.createDataFrame(
        [("f", "1", "a", 10), ("f", "1", "a", 50), ("f", "1", "b", 10), ("f", "1", "c", 10),
         ("f", "1", "A", 10), ("f", "2", "b", 30)], "feed_name string, processing_dttm string, key string, t int")
    responses = spark.createDataFrame(
        [("a", "[]", 10), ("a", None, 1), ("b", "{oops", 20), ("b", "[1]", 40), ("c", None, 5)],
        "key string, body string, t int")
    got = concept_jobs.cache_coverage(
        requests.withColumn("requested_at", F.timestamp_seconds("t")),
        responses.withColumn("fetched_at", F.timestamp_seconds("t")))
    assert {tuple(r) for r in got.collect()} == {("f", "1", 5, 4, 1, 1, 2, 0.25), ("f", "2", 1, 1, 1, 0, 0, 1.0)}


@pytest.fixture(scope="module")
def annotated(spark, data_root):
    """The annotation of every distinct text of the feeds."""
    return {r.term: r for r in jobs.best_annotation(spark, f"{data_root}/sf0.001").collect()}


def test_coded_rows_equal_a_lookup_row_by_row(spark, data_root, annotated):
    tables = f"{data_root}/sf0.001"
    names = concept_jobs.CODED_COLUMNS
    feed = jobs.Tables(spark, tables).feed().select("record_id", "processing_dttm", *names).collect()
    totals = defaultdict(Counter)
    for row in feed:
        for name in names:
            if row[name] in annotated:
                totals[row.processing_dttm, name][annotated[row[name]].ontology_uri] += 1
    dominant = {k: min(c, key=lambda uri: (-c[uri], uri)) for k, c in totals.items()}
    want = Counter()
    for row in feed:
        coded = [row.record_id, row.processing_dttm]
        for name in names:
            found = annotated.get(row[name])
            fits = found and found.ontology_uri == dominant[row.processing_dttm, name]
            coded += [row[name], found.class_uri if fits else None]
        want[tuple(coded)] += 1
    assert Counter(map(tuple, concept_jobs.coded_specimen_rows(spark, tables).collect())) == want


def test_subject_history_equals_a_count_row_by_row(spark, data_root, annotated):
    tables = f"{data_root}/sf0.001"
    t = jobs.Tables(spark, tables)
    want = {}
    for place, (feed, names) in enumerate([("specimen_valid", ["diagnosis_text", "drug_name"]),
                                           ("visit_valid", ["visit_reason"])]):
        for row in t.feed(feed).select("subject_code", "processing_dttm", *names).collect():
            for found in {annotated[row[n]][1:3] for n in names if row[n] in annotated}:
                seen = want.setdefault((row.subject_code, found), ([0, 0], []))
                seen[0][place] += 1
                seen[1].append(int(row.processing_dttm))
    flat = {(subject, class_uri, uri, *rows, str(min(ts)), str(max(ts)))
            for (subject, (uri, class_uri)), (rows, ts) in want.items()}
    got = concept_jobs.subject_concept_history(spark, tables).collect()
    assert {tuple(r) for r in got} == flat and len(got) == len(flat)
