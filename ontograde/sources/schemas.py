"""Declared schemas of the tables this library reads.

Reading with a declared schema keeps batch ids as text, skips schema inference over many files and
fails early when a table drifts from what the profile expects.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TEXT_LIST = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SPECIMEN_SCHEMA = _schema(
    ("record_id", T.LongType()), ("subject_code", S), ("accession_no", S),
    ("specimen_type", S), ("body_site", S), ("diagnosis_text", S), ("drug_name", S),
    ("sample_colour", S), ("clinician_note", S), ("visit_no", T.IntegerType()),
    ("result_value", T.DoubleType()), ("site_id", T.LongType()), ("is_fasting", T.BooleanType()),
    ("collected_at", T.TimestampType()), ("assay_codes", TEXT_LIST),
    ("lab", _schema(("code", S), ("city", S))), ("processing_dttm", S),
)

VISIT_SCHEMA = _schema(
    ("visit_id", T.LongType()), ("subject_code", S), ("department", S), ("visit_reason", S),
    ("discharge_status", S), ("home_region", S), ("payer", S), ("admitted_on", T.DateType()),
    ("length_of_stay", T.IntegerType()), ("charges", T.DoubleType()), ("processing_dttm", S),
)

CONCEPT_SCHEMA = _schema(
    ("class_uri", S), ("ontology_uri", S), ("pref_label", S), ("definitions", TEXT_LIST),
    ("synonyms", TEXT_LIST),
)

ONTOLOGY_SCHEMA = _schema(
    ("ontology_uri", S), ("acronym", S), ("ontology_name", S), ("loaded_at", T.TimestampType()),
)

RESPONSE_SCHEMA = _schema(("key", S), ("body", S), ("error", S), ("fetched_at", T.TimestampType()))

DECLARED = {
    "specimen_valid": SPECIMEN_SCHEMA,
    "visit_valid": VISIT_SCHEMA,
    "concept_terms": CONCEPT_SCHEMA,
    "ontology_catalog": ONTOLOGY_SCHEMA,
    "recommender_responses": RESPONSE_SCHEMA,
    "class_responses": RESPONSE_SCHEMA,
    "ontology_responses": RESPONSE_SCHEMA,
}
