import json
import time

from ontograde.plans.cache import FETCH_SCHEMA, LOCAL_ANSWERS, ResponseCache, answer_locally, fill_caches
from ontograde.sources.service import concept_answers, fetch_responses, ontology_answers
from ontograde.sources.store import ResultStore


def _service(down):
    """A made-up service: answers every key but those of `down`."""
    def fetch(kind, key):
        if key in down:
            raise TimeoutError("no answer to " + key + "." * 2000)
        if kind == "recommender":
            hit = {"text": key, "matchType": "PREF", "annotatedClass": {"links": {"self": f"class:{key}"}}}
            return json.dumps([{"ontologies": [{"@id": "onto:1"}], "coverageResult": {"annotations": [hit]}}])
        return json.dumps({"prefLabel": key, "name": key})
    return fetch


def test_all_caches_fill_and_only_failed_keys_are_asked_again(spark, scratch):
    store = ResultStore(spark, scratch)
    terms = spark.createDataFrame([("red",), ("red",), ("blue",), ("green",)], "key string")
    first = fill_caches(store, terms, _service({"green", "class:blue"}), buckets=2).collect()
    assert {(r.kind, r.key, r.error is None) for r in first} == {
        ("recommender", "red", True), ("recommender", "blue", True), ("recommender", "green", False),
        ("class", "class:red", True), ("class", "class:blue", False), ("ontology", "onto:1", True)}
    assert all(len(r.error) > 2000 for r in first if r.error)
    second = fill_caches(store, terms, _service(set()), buckets=2).collect()
    assert {(r.kind, r.key) for r in second} == {
        ("recommender", "green"), ("class", "class:blue"), ("class", "class:green")}
    assert fill_caches(store, terms, _service(set()), buckets=2).count() == 0
    for kind, size in (("recommender", 3), ("class", 3), ("ontology", 1)):
        assert ResponseCache(store, 2, kind).read().count() == size


def test_terms_classes_and_ontologies_are_answered_and_stored_without_a_service(spark, scratch):
    """The answers here are made up."""
    store, service = ResultStore(spark, scratch), _service(set())
    empty = spark.createDataFrame([], "key string, body string, error string, fetched_at timestamp")
    old = spark.createDataFrame([("red", service("recommender", "red"))], "key string, body string").selectExpr(
        "*", "string(null) error", "timestamp'2026-01-01' fetched_at")
    new = spark.createDataFrame([("blue", service("recommender", "blue"))], "key string, body string").selectExpr(
        "*", "string(null) error", "timestamp'2026-01-01' fetched_at")
    concepts = spark.createDataFrame([("class:red", "onto:1", "Red", ["A colour"], ["ruby"])],
                                     "class_uri string, ontology_uri string, pref_label string, definitions array<string>, synonyms array<string>")
    catalog = spark.createDataFrame([("onto:1", "ONE", "First")], "ontology_uri string, acronym string, ontology_name string")
    found = answer_locally(
        store, spark.createDataFrame([("red",), ("blue",)], "key string"),
        {"recommender": old, "class": empty, "ontology": empty},
        {"recommender": lambda keys: new.join(keys, "key", "left_semi"), "class": lambda keys: concept_answers(keys, concepts),
         "ontology": lambda keys: ontology_answers(keys, catalog)}).collect()
    assert {(r.kind, r.key, r.error is None) for r in found} == {
        ("recommender", "blue", True), ("class", "class:red", True), ("class", "class:blue", False), ("ontology", "onto:1", True)}
    bodies = {r.key: json.loads(r.body) for r in found if r.body and r.kind != "recommender"}
    assert bodies["class:red"]["synonym"] == ["ruby"] and bodies["onto:1"]["name"] == "First"
    assert sum(store.read(LOCAL_ANSWERS, FETCH_SCHEMA, kind).count() for kind in ("recommender", "class", "ontology")) == 4
    assert ResponseCache(store, 2, "class").read().count() == 0


def test_calls_overlap_up_to_their_number_and_keep_their_pace(spark):
    def timed(key):
        start = time.time()
        time.sleep(0.3)
        return json.dumps([start, time.time()])

    keys = spark.createDataFrame([(str(i),) for i in range(24)], "key string")
    spans = [json.loads(r.body) for r in fetch_responses(keys, timed, partitions=1, calls=6).collect()]
    overlap = max(sum(a <= start < b for a, b in spans) for start, _ in spans)
    assert len(spans) == 24 and 4 <= overlap <= 6
    assert max(b for _, b in spans) - min(a for a, _ in spans) < 24 * 0.3 / 2
    paced = fetch_responses(keys.limit(6), timed, partitions=1, calls=6, per_second=10).collect()
    starts = sorted(json.loads(r.body)[0] for r in paced)
    assert all(b - a > 0.05 for a, b in zip(starts, starts[1:], strict=False))


def test_failed_calls_are_made_again(spark, scratch):
    def flaky(key):
        with open(f"{scratch}/{key}", "a+") as tries:
            tries.write("x")
            tries.seek(0)
            if len(tries.read()) < (3 if key == "late" else 9):
                raise TimeoutError("busy")
        return "[]"

    keys = spark.createDataFrame([("late",), ("never",)], "key string")
    got = {r.key: (r.body, r.error) for r in fetch_responses(keys, flaky, attempts=3, first_wait=0.01).collect()}
    assert got == {"late": ("[]", None), "never": (None, "TimeoutError: busy")}
