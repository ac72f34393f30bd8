"""Column expressions shared by every stage.

All helpers return `Column` expressions built from Spark's built-in functions, so they run inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A token is a maximal run of Unicode letters and digits, taken from the lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Types whose values are never profiled, whatever the column is called.
UNPROFILED_TYPES = (
    T.IntegerType,
    T.DoubleType,
    T.ArrayType,
    T.MapType,
    T.StructType,
    T.BinaryType,
)

# Types whose values are profiled as text.
PROFILED_TYPES = (
    T.StringType,
    T.LongType,
    T.ShortType,
    T.ByteType,
    T.FloatType,
    T.DecimalType,
    T.BooleanType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)

# Columns whose name contains this text hold the batch id and are never profiled.
BATCH_COLUMN_MARK = "processing_dttm"


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name, even with dots, hyphens or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text, in order; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))


def tokens_text(text: Column) -> Column:
    """Tokens joined by single spaces: the form on which phrases are compared."""
    return F.array_join(tokens(text), " ")


def is_profiled(field: T.StructField) -> bool:
    """Whether a column's values are profiled: by type, and never the batch column."""
    if BATCH_COLUMN_MARK in field.name:
        return False
    return isinstance(field.dataType, PROFILED_TYPES) and not isinstance(
        field.dataType, UNPROFILED_TYPES
    )


def utc_wall_time(instant: Column) -> Column:
    """The UTC date and time of an instant, without passing through the session's time zone, where
    two instants can share one local time when clocks go back."""
    seconds = (F.unix_micros(instant).cast("decimal(24,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast(T.TimestampNTZType()) + F.make_dt_interval(secs=seconds)


def value_text(value: Column, data_type: T.DataType) -> Column:
    """A cell as profiled text.

    Strings are kept as stored. Timestamps render as UTC wall-clock time
    (`yyyy-MM-dd HH:mm:ss` plus a trimmed fraction) whatever the session time zone is.
    """
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, T.TimestampType):
        return utc_wall_time(value).cast(T.StringType())
    return value.cast(T.StringType())


def name_term(name: Column) -> Column:
    """A column name as lookup text: underscores become word breaks."""
    return F.translate(name, "_", " ")


def first_definition(definitions: Column) -> Column:
    """First element of a definitions array; NULL when the array is NULL or empty."""
    return F.get(definitions, 0)


def clean_description(text: Column) -> Column:
    """Deletes double quotes and turns line feeds into spaces."""
    return F.translate(text, '\n"', " ")


def instance_description(definitions: Column, pref_label: Column) -> Column:
    """Description shown in the instance dictionary: first definition, else the label, cleaned."""
    label = F.when(pref_label != "", pref_label)
    return clean_description(F.coalesce(first_definition(definitions), label, F.lit("")))


def schema_description(definitions: Column) -> Column:
    """Description shown in the schema dictionary: the first definition unchanged, else ''."""
    return F.coalesce(first_definition(definitions), F.lit(""))


def join_synonyms(synonyms: Column) -> Column:
    """Synonyms joined by ',' in stored order; '' when NULL or empty."""
    return F.coalesce(F.array_join(synonyms, ","), F.lit(""))


def clean_ontology_name(name: Column) -> Column:
    """Ontology display name; NULL, '' and the text '[]' all become ''."""
    return F.when(name.isNull() | name.isin("", "[]"), F.lit("")).otherwise(name)


def is_blank(value: Column) -> Column:
    """NULL or the empty string; whitespace-only text is not blank."""
    return value.isNull() | (value == "")
