"""Cached answers of a term-annotation service, decoded with Spark's JSON functions.

A response table has `key, body, error, fetched_at`: one row per call, the body as returned (NULL
when the call failed). The decoders turn the latest usable body of each key into the same
relations the vocabulary route produces, so later stages cannot tell the routes apart:

* recommendations -> annotations (term, ontology_uri, class_uri, match_type, matched_text);
* class details -> concepts (class_uri, pref_label, definitions, synonyms);
* ontology details -> ontology names.

Every body is parsed by Spark on the executors; broken bodies give no row and never raise.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.functions.text import (
    clean_description,
    clean_ontology_name,
    join_synonyms,
    schema_description,
    utc_wall_time,
)

RECOMMENDATION_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "ontologies", T.ArrayType(T.StructType([T.StructField("@id", T.StringType())]))
            ),
            T.StructField(
                "coverageResult",
                T.StructType(
                    [
                        T.StructField(
                            "annotations",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("text", T.StringType()),
                                        T.StructField("matchType", T.StringType()),
                                        T.StructField(
                                            "annotatedClass",
                                            T.StructType(
                                                [
                                                    T.StructField(
                                                        "links",
                                                        T.StructType(
                                                            [T.StructField("self", T.StringType())]
                                                        ),
                                                    )
                                                ]
                                            ),
                                        ),
                                    ]
                                )
                            ),
                        )
                    ]
                ),
            ),
        ]
    )
)

CLASS_SCHEMA = T.StructType(
    [
        T.StructField("prefLabel", T.StringType()),
        T.StructField("definition", T.ArrayType(T.StringType())),
        T.StructField("synonym", T.ArrayType(T.StringType())),
    ]
)

ONTOLOGY_SCHEMA = T.StructType([T.StructField("name", T.StringType())])


def is_json(body: Column) -> Column:
    """Whether the whole body is well-formed JSON (any value, including `null`). Trailing text makes
    it malformed; a repeated name doesn't. The body is put before a marker in an object, which can
    only be read when everything in front of it is complete, and has two names only when the body is a
    single value."""
    wrapped = F.concat(F.lit('{"body":'), body, F.lit(',"end":1}'))
    single = F.size(F.json_object_keys(wrapped)) == 2
    return F.coalesce(single & (F.get_json_object(wrapped, "$.end") == "1"), F.lit(False))


def is_json_array(body: Column) -> Column:
    return is_json(body) & F.json_array_length(body).isNotNull()


def is_json_object(body: Column) -> Column:
    return is_json(body) & F.json_object_keys(body).isNotNull()


def latest_bodies(responses: DataFrame) -> DataFrame:
    """Per key, the row with the latest fetched_at among rows with a body (ties: greatest body).

    Failed calls never replace an answer, so a key that failed after a good fetch keeps it.
    """
    order = Window.partitionBy("key").orderBy(F.col("fetched_at").desc(), F.col("body").desc())
    return (
        responses.where(F.col("body").isNotNull())
        .withColumn("recency", F.row_number().over(order))
        .where(F.col("recency") == 1)
        .drop("recency")
    )


def recommendation_fields(body: Column) -> Column:
    """The fields read from a recommendation body: first recommendation, its first ontology and
    first annotation. NULL fields when the body is not a non-empty JSON array."""
    first = F.get(F.from_json(body, RECOMMENDATION_SCHEMA), 0)
    annotation = F.get(first["coverageResult"]["annotations"], 0)
    usable = is_json_array(body) & (F.json_array_length(body) > 0)
    return F.when(
        usable,
        F.struct(
            F.get(first["ontologies"], 0)["@id"].alias("ontology_uri"),
            annotation["annotatedClass"]["links"]["self"].alias("class_uri"),
            annotation["matchType"].alias("match_type"),
            annotation["text"].alias("matched_text"),
        ),
    )


def decodes_recommendation(body: Column) -> Column:
    """Whether a recommendation body alone decodes to an annotation."""
    f = recommendation_fields(body)
    return F.coalesce(
        f.isNotNull()
        & f["ontology_uri"].isNotNull()
        & f["class_uri"].isNotNull()
        & f["match_type"].isNotNull()
        & f["matched_text"].isNotNull(),
        F.lit(False),
    )


def decode_recommendations(responses: DataFrame) -> DataFrame:
    """One annotation per looked-up term: term, ontology_uri, class_uri, match_type,
    matched_text. Terms whose latest answer is empty, broken or incomplete give no row."""
    latest = latest_bodies(responses)
    return latest.where(decodes_recommendation(F.col("body"))).select(
        F.col("key").alias("term"), recommendation_fields(F.col("body")).alias("f")
    ).select("term", "f.ontology_uri", "f.class_uri", "f.match_type", "f.matched_text")


def decodes_class(body: Column) -> Column:
    return F.coalesce(is_json_object(body), F.lit(False))


def decode_class_details(responses: DataFrame) -> DataFrame:
    """One concept per class key whose latest body is a JSON object: class_uri, pref_label
    ('' when absent), definitions and synonyms (empty when absent), array order kept."""
    latest = latest_bodies(responses).where(decodes_class(F.col("body")))
    parsed = latest.select(
        F.col("key").alias("class_uri"), F.from_json("body", CLASS_SCHEMA).alias("c")
    )
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return parsed.select(
        "class_uri",
        F.coalesce(F.col("c.prefLabel"), F.lit("")).alias("pref_label"),
        F.coalesce(F.col("c.definition"), empty).alias("definitions"),
        F.coalesce(F.col("c.synonym"), empty).alias("synonyms"),
    )


def ontology_name(body: Column) -> Column:
    """Display name from an ontology body; '' when absent, NULL, '', '[]' or unparsable."""
    name = F.when(is_json_object(body), F.from_json(body, ONTOLOGY_SCHEMA)["name"])
    return clean_ontology_name(name)


def decode_ontology_names(responses: DataFrame) -> DataFrame:
    """One name per ontology key with a body: ontology_uri, ontology_name."""
    return latest_bodies(responses).select(
        F.col("key").alias("ontology_uri"), ontology_name(F.col("body")).alias("ontology_name")
    )


# -- health of the cache ---------------------------------------------------------------------

SOURCES: dict[str, Callable[[Column], Column]] = {
    "recommender": decodes_recommendation,
    "class": decodes_class,
    "ontology": lambda body: F.lit(True),
}


def bad_reason(body: Column, decodes: Callable[[Column], Column]) -> Column:
    """'failed', 'unparsable', 'no_content' or NULL for a good row."""
    return (
        F.when(body.isNull(), F.lit("failed"))
        .when(~is_json(body), F.lit("unparsable"))
        .when(~decodes(body), F.lit("no_content"))
    )


def quarantine(responses: DataFrame, source: str) -> DataFrame:
    """Bad rows of one response table with their reason: source, key, fetched_at, reason."""
    reason = bad_reason(F.col("body"), SOURCES[source])
    return responses.select(
        F.lit(source).alias("source"), "key", "fetched_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.to_date(utc_wall_time(ts))


def fetch_health(responses: DataFrame) -> DataFrame:
    """Per UTC fetch date of the recommender cache: fetches, distinct keys, failed, unparsable,
    no_content, empty answers ('[]') and rows that decode to an annotation on their own."""
    body = F.col("body")
    reason = bad_reason(body, decodes_recommendation)

    def count_when(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return responses.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("key").alias("distinct_keys"),
        count_when(reason == "failed").alias("failed"),
        count_when(reason == "unparsable").alias("unparsable"),
        count_when(reason == "no_content").alias("no_content"),
        count_when(body == "[]").alias("empty_answers"),
        count_when(reason.isNull()).alias("annotated"),
    )


# -- cache maintenance -----------------------------------------------------------------------


def current_answers(responses: DataFrame) -> DataFrame:
    """The cache view of fetch results: per key with any body, the latest body and fetched_at."""
    return latest_bodies(responses).select("key", "body", "fetched_at")


def pending_keys(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Candidate keys with no cached successful answer (keys that only failed are included)."""
    cached = responses.where(F.col("body").isNotNull()).select("key").distinct()
    return candidates.select("key").distinct().join(cached, "key", "left_anti")


class CachedAnswers:
    """Cached service answers in the place of a vocabulary: a profile takes either.

    A text's annotation is the cached answer whose key equals the text exactly; texts never looked
    up have none.
    """

    def __init__(self, recommendations: DataFrame, classes: DataFrame, ontologies: DataFrame):
        self.recommendations = recommendations
        self.classes = classes
        self.ontologies = ontologies

    @cached_property
    def annotations(self) -> DataFrame:
        return decode_recommendations(self.recommendations)

    @cached_property
    def concepts(self) -> DataFrame:
        return decode_class_details(self.classes)

    @cached_property
    def ontology_names(self) -> DataFrame:
        return decode_ontology_names(self.ontologies)

    @cached_property
    def reference(self) -> DataFrame:
        """What the schema dictionary shows of each class."""
        return self.concepts.select(
            "class_uri", "pref_label", schema_description(F.col("definitions")).alias("schema_description"),
            join_synonyms(F.col("synonyms")).alias("synonyms"))


def dictionary_from_responses(frequencies: DataFrame, annotations: DataFrame,
                              concepts: DataFrame, ontology_names: DataFrame,
                              feed_name: str) -> DataFrame:
    """Instance dictionary rows from decoded service answers.

    A value's annotation is the one whose term equals it exactly; class details and ontology
    names are matched by exact key. Description: first definition, else a non-empty label,
    else ''; cleaned as on the vocabulary route.
    """
    label = F.when(F.col("pref_label") != "", F.col("pref_label"))
    description = clean_description(F.coalesce(F.get("definitions", 0), label, F.lit("")))
    matched = frequencies.join(
        annotations.withColumnRenamed("term", "field_value"), "field_value"
    )
    return (
        matched.join(concepts, "class_uri", "left")
        .join(ontology_names, "ontology_uri", "left")
        .select(
            F.lit(feed_name).alias("feed_name"),
            "field_name",
            "field_value",
            F.col("frequency").cast("long").alias("frequency"),
            description.alias("description"),
            F.col("match_type").alias("preferred_type"),
            F.col("matched_text").alias("preferred_label"),
            "ontology_uri",
            F.coalesce("ontology_name", F.lit("")).alias("ontology_name"),
            "ts",
        )
    )
