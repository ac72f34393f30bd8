"""Small inputs built by the tests. The vocabulary and the feed are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Ontology id, display name, and (preferred label, synonyms) of each concept.
VOCABULARY = {
    "colour": ("Colours", [("red", []), ("blue", ["navy", "azure"])]),
    "hardware": ("Hardware", [("bolt", []), ("gear", ["cog"]), ("plate", []),
                              ("widget", ["gizmo"]), ("small widget", [])]),
    "size": ("Sizes", [("SMALL", []), ("MEDIUM", []), ("LARGE", ["big"]), ("size", [])]),
    "trade": ("Trade terms", [("STANDARD", []), ("ECONOMY", []), ("PROMOTION", ["PROMO"]),
                              ("brand", ["make", "marque"]), ("retail price", ["price"]),
                              ("MACHINERY", []), ("FURNITURE", []), ("CAR", ["AUTOMOBILE"])]),
}

DEFINITIONS = {
    "red": ['The colour of "blood".\nWarm.'],
    "bolt": ["A threaded fastener.", "A door bar."],
    "brand": ["A maker's mark."],
}


def class_uri(onto: str, label: str) -> str:
    return f"urn:onto:{onto}/{label.lower().replace(' ', '-')}"


def concept_rows() -> list[tuple]:
    rows = []
    for onto, (_, concepts) in VOCABULARY.items():
        for label, synonyms in concepts:
            rows.append((class_uri(onto, label), f"urn:onto:{onto}", label,
                         DEFINITIONS.get(label, []), synonyms))
    return rows


CONCEPT_SCHEMA = T.StructType([
    T.StructField("class_uri", T.StringType()),
    T.StructField("ontology_uri", T.StringType()),
    T.StructField("pref_label", T.StringType()),
    T.StructField("definitions", T.ArrayType(T.StringType())),
    T.StructField("synonyms", T.ArrayType(T.StringType())),
])


def concepts(spark: SparkSession, duplicate_first: bool = True):
    rows = concept_rows()
    if duplicate_first:
        rows = rows + [rows[0]]
    return spark.createDataFrame(rows, CONCEPT_SCHEMA)


def ontologies(spark: SparkSession):
    rows = [(f"urn:onto:{k}", name) for k, (name, _) in VOCABULARY.items()]
    return spark.createDataFrame(rows, "ontology_uri string, ontology_name string")


ITEMS_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("sku", T.LongType()),
    T.StructField("shade", T.StringType()),
    T.StructField("part-kind", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("processing_dttm", T.StringType()),
])

# A made-up feed with NULLs, empty strings, case variants and a hyphenated column name.
ITEMS = [
    (1, 1.5, 100, "red", "bolt", "SMALL", "zzz", "b0"),
    (2, 2.5, 101, "red", "gizmo", "STANDARD", "it's", "b0"),
    (3, 3.5, 102, "navy", "small widget", "", "zzz", "b0"),
    (4, 4.5, 103, "bolt", "red bolt", None, "", "b0"),
    (5, 5.5, 104, "Red", "qqq", "", None, "b0"),
    (6, 6.5, 105, "blue", "gear", "LARGE", "zzz", "b1"),
]


def items(spark: SparkSession):
    return spark.createDataFrame(ITEMS, ITEMS_SCHEMA)
