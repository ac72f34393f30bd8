import datetime
import json

from pyspark.sql import functions as F

from fixtures import concepts, items, ontologies
from ontograde.operators import responses
from ontograde.operators.columns import value_frequencies
from ontograde.operators.dictionary import instance_dictionary
from ontograde.operators.vocabulary import Vocabulary, annotate

T0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
SCHEMA = "key string, body string, error string, fetched_at timestamp"


def _at(days):
    return T0 + datetime.timedelta(days=days)


def _reco(onto, cls, text, mtype):
    return json.dumps([{"ontologies": [{"@id": onto}], "coverageResult": {"annotations": [
        {"text": text, "matchType": mtype, "annotatedClass": {"links": {"self": cls}}}]}}])


# Made-up cached answers, including broken and failed ones.
RECOMMENDATIONS = [
    ("navy", _reco("urn:onto:colour", "urn:onto:colour/blue", "navy", "SYN"), None, _at(0)),
    ("navy", None, "timeout", _at(3)),
    ("empty", "[]", None, _at(0)),
    ("blank", "", None, _at(0)),
    ("nullbody", None, "500", _at(0)),
    ("oops", "{oops", None, _at(0)),
    ("errors", '{"errors":["x"]}', None, _at(0)),
    ("jsonnull", "null", None, _at(0)),
    ("noannot", json.dumps([{"ontologies": [{"@id": "o"}], "coverageResult": {"annotations": []}}]),
     None, _at(0)),
    ("two", json.dumps([
        {"ontologies": [{"@id": "o1"}, {"@id": "o2"}], "coverageResult": {"annotations": [
            {"text": "A", "matchType": "PREF", "annotatedClass": {"links": {"self": "c1"}}},
            {"text": "B", "matchType": "SYN", "annotatedClass": {"links": {"self": "c2"}}}]}},
        {"ontologies": [{"@id": "o3"}], "coverageResult": {"annotations": []}}]), None, _at(0)),
    ("later", _reco("o", "c-old", "x", "PREF"), None, _at(0)),
    ("later", _reco("o", "c-new", "x", "PREF"), None, _at(1)),
]


def test_decode_recommendations(spark):
    df = spark.createDataFrame(RECOMMENDATIONS, SCHEMA)
    got = {r.term: tuple(r)[1:] for r in responses.decode_recommendations(df).collect()}
    assert got == {
        "navy": ("urn:onto:colour", "urn:onto:colour/blue", "SYN", "navy"),
        "two": ("o1", "c1", "PREF", "A"),
        "later": ("o", "c-new", "PREF", "x"),
    }
    reasons = {(r.key, r.reason) for r in responses.quarantine(df, "recommender").collect()}
    assert ("nullbody", "failed") in reasons and ("navy", "failed") in reasons
    assert ("blank", "unparsable") in reasons and ("oops", "unparsable") in reasons
    assert {("empty", "no_content"), ("errors", "no_content"), ("jsonnull", "no_content"),
            ("noannot", "no_content")} <= reasons
    assert not any(k in ("two", "later") for k, _ in reasons)


def test_decode_class_and_ontology_details(spark):
    classes = spark.createDataFrame([
        ("c1", json.dumps({"prefLabel": "P", "definition": ["d1", "d2"], "synonym": ["s"]}), None, _at(0)),
        ("c2", json.dumps({"definition": None}), None, _at(0)),
        ("c3", "[]", None, _at(0)),
        ("c4", "{oops", None, _at(0)),
    ], SCHEMA)
    got = {r.class_uri: tuple(r)[1:] for r in responses.decode_class_details(classes).collect()}
    assert got == {"c1": ("P", ["d1", "d2"], ["s"]), "c2": ("", [], [])}
    onts = spark.createDataFrame([
        ("o1", '{"name": "One"}', None, _at(0)), ("o1", None, "err", _at(2)),
        ("o2", '{"name": "[]"}', None, _at(0)), ("o3", "{oops", None, _at(0)),
        ("o4", '{"acronym": "X"}', None, _at(0)),
    ], SCHEMA)
    got = {r.ontology_uri: r.ontology_name for r in responses.decode_ontology_names(onts).collect()}
    assert got == {"o1": "One", "o2": "", "o3": "", "o4": ""}


def test_route_equivalence(spark):
    """Vocabulary annotations rendered as service answers decode to the same dictionary."""
    vocab = Vocabulary(concepts(spark), ontologies(spark))
    feed = items(spark)
    freqs = value_frequencies(feed, nonblank=True)
    terms = freqs.select(F.col("field_value").alias("term")).distinct()
    best = annotate(terms, "term", ["term"], vocab)
    bodies = best.select(
        F.col("term").alias("key"),
        F.to_json(F.array(F.struct(
            F.array(F.struct(F.col("ontology_uri").alias("@id"))).alias("ontologies"),
            F.struct(F.array(F.struct(
                F.col("matched_text").alias("text"), F.col("match_type").alias("matchType"),
                F.struct(F.struct(F.col("class_uri").alias("self")).alias("links"))
                .alias("annotatedClass"))).alias("annotations")).alias("coverageResult"),
        ))).alias("body"),
        F.lit(None).cast("string").alias("error"), F.lit(T0).alias("fetched_at"),
    )
    class_bodies = concepts(spark).dropDuplicates(["class_uri"]).select(
        F.col("class_uri").alias("key"),
        F.to_json(F.struct(F.col("pref_label").alias("prefLabel"),
                           F.col("definitions").alias("definition"),
                           F.col("synonyms").alias("synonym"))).alias("body"),
        F.lit(None).cast("string").alias("error"), F.lit(T0).alias("fetched_at"))
    onto_bodies = ontologies(spark).select(
        F.col("ontology_uri").alias("key"), F.to_json(F.struct(F.col("ontology_name").alias("name")))
        .alias("body"), F.lit(None).cast("string").alias("error"), F.lit(T0).alias("fetched_at"))
    from_cache = responses.dictionary_from_responses(
        freqs, responses.decode_recommendations(bodies),
        responses.decode_class_details(class_bodies),
        responses.decode_ontology_names(onto_bodies), "items")
    from_vocab = instance_dictionary(feed, vocab, "items")
    assert sorted(from_cache.collect()) == sorted(from_vocab.collect())


def test_pending_keys_and_cache_merge(spark, scratch):
    from ontograde.plans.cache import ResponseCache
    from ontograde.sources.store import ResultStore

    df = spark.createDataFrame(RECOMMENDATIONS, SCHEMA)
    cands = spark.createDataFrame([("navy",), ("nullbody",), ("new",), ("later",)], "key string")
    assert sorted(r.key for r in responses.pending_keys(cands, df).collect()) == ["new", "nullbody"]
    cache = ResponseCache(ResultStore(spark, scratch), buckets=4)
    first, second = df.where(F.col("fetched_at") <= _at(0)), df.where(F.col("fetched_at") > _at(0))
    cache.merge(second)
    cache.merge(first)
    cache.merge(second)
    got = {r.key: r.body for r in cache.read().collect()}
    want = {r.key: r.body for r in responses.current_answers(df).collect()}
    assert got == want and "nullbody" not in got and json.loads(got["later"])[0]


def test_fetch_records_failures_for_retry(spark):
    from ontograde.sources.service import fetch_responses

    def fetch(key):
        if key == "bad":
            raise RuntimeError("service down")
        return json.dumps({"echo": key})

    keys = spark.createDataFrame([("a",), ("bad",), ("navy",), ("a",)], "key string")
    cached = spark.createDataFrame(RECOMMENDATIONS, SCHEMA)
    got = {r.key: (r.body, r.error) for r in fetch_responses(keys, fetch, cached).collect()}
    assert set(got) == {"a", "bad"}
    assert got["a"] == ('{"echo": "a"}', None)
    assert got["bad"][0] is None and "service down" in got["bad"][1]


def test_vocabulary_answers_decode_to_the_vocabulary_annotation(spark):
    from ontograde.sources.service import vocabulary_answers

    vocab = Vocabulary(concepts(spark), ontologies(spark))
    keys = spark.createDataFrame([("red bolt",), ("zzz",)], "key string")
    answers = vocabulary_answers(keys, vocab)
    got = {r.term: (r.ontology_uri, r.matched_text)
           for r in responses.decode_recommendations(answers).collect()}
    assert got == {"red bolt": ("urn:onto:colour", "red")}
    assert {r.key: r.body for r in answers.collect()}["zzz"] == "[]"


def test_only_complete_json_counts(spark):
    good = ['{"a":1,"a":2}', "null", "[]", '""', " 3 ", '{"a":"}"}']
    bad = ['{"prefLabel":"P"} x', "{oops", "", '{"a":1', "[1] 2", '[1],"x":1', '{},"body":{}']
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    got = {r.body for r in df.where(responses.is_json(F.col("body"))).collect()}
    assert got == set(good)
