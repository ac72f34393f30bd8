"""Jobs that put concepts to use: coded rows, subjects' histories, ontology decisions, cache coverage.

Same conventions as `ontograde.plans.jobs`: each job takes (spark, tables_dir) plus optional
parameters and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontograde.functions.text import is_blank
from ontograde.operators import columns, dominance
from ontograde.operators.vocabulary import Vocabulary, annotate, ontology_scores
from ontograde.plans.jobs import FEEDS, SPECIMEN, VISIT, Tables
from ontograde.sources.store import shared_dir

CODED_COLUMNS = ("specimen_type", "body_site", "diagnosis_text", "drug_name", "sample_colour")


def code_rows(feed: DataFrame, names: tuple[str, ...], vocab: Vocabulary, feed_name: str,
              batch_col: str = columns.BATCH_COLUMN) -> DataFrame:
    """Every row of a feed with `<name>_class` for each of `names`: the concept of the cell's text, if
    it belongs to the ontology dominant in that column and batch, else NULL.

    Texts are annotated once per batch and column; the rows then look their class up, so no row is
    reshaped.
    """
    shared_dir(feed.sparkSession)
    keys = ["ts", "field_name", "field_value", "frequency"]
    cells = columns.value_cells(feed, batch_col, names).where(~is_blank(F.col("field_value")))
    counted = cells.groupBy("ts", "field_name", "field_value").agg(F.count(F.lit(1)).alias("frequency"))
    coded = annotate(counted, "field_value", keys, vocab).select(
        *keys, "ontology_uri", "class_uri", F.lit(feed_name).alias("feed_name")).checkpoint()
    dominant = dominance.dominant_ontology(coded)
    classes = coded.join(dominant, ["feed_name", "ts", "field_name", "ontology_uri"], "left_semi")
    rows = feed
    for name in names:
        lookup = classes.where(F.col("field_name") == name).select(
            F.col("ts").alias("_ts"), F.col("field_value").alias("_text"),
            F.col("class_uri").alias(f"{name}_class"))
        found = (F.col(batch_col) == F.col("_ts")) & (F.col(name) == F.col("_text"))
        rows = rows.join(lookup, found, "left").drop("_ts", "_text")
    return rows


def coded_specimen_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every specimen row with the matched concept beside the typed text of its coded columns."""
    t = Tables(spark, tables_dir)
    feed = t.feed().select("record_id", "processing_dttm", *CODED_COLUMNS)
    beside = [c for name in CODED_COLUMNS for c in (name, f"{name}_class")]
    return code_rows(feed, CODED_COLUMNS, t.vocab, SPECIMEN).select(
        "record_id", "processing_dttm", *beside)


def subject_concept_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's concepts over both feeds, with the rows that name them and the first and last
    batch. Rows without a subject code are listed together under NULL."""
    t = Tables(spark, tables_dir)
    shared_dir(spark)
    sources = [(SPECIMEN, ["diagnosis_text", "drug_name"]), (VISIT, ["visit_reason"])]
    counted = [
        t.feed(feed).groupBy("subject_code", "processing_dttm", *names).agg(
            F.count(F.lit(1)).alias("rows"))
        for feed, names in sources
    ]
    texts = reduce(DataFrame.unionByName, [
        t.feed(feed).select(F.col(name).alias("text")) for feed, names in sources for name in names
    ]).where(~is_blank(F.col("text"))).distinct()
    concepts = annotate(texts, "text", ["text"], t.vocab).select(
        "text", F.struct("class_uri", "ontology_uri").alias("concept")).checkpoint()
    named = []
    for (feed, names), rows in zip(sources, counted):
        for name in names:
            rows = rows.join(concepts.select(F.col("text").alias(name), F.col("concept").alias(
                f"{name}_concept")), name, "left")
        # A row that names one concept in two columns counts once.
        found = F.array_distinct(F.array_compact(F.array(*[F.col(f"{n}_concept") for n in names])))
        named.append(rows.select(
            "subject_code", "processing_dttm", F.explode(found).alias("concept"),
            F.when(F.lit(feed == SPECIMEN), F.col("rows")).otherwise(0).alias("specimen_rows"),
            F.when(F.lit(feed == VISIT), F.col("rows")).otherwise(0).alias("visit_rows")))
    arrival = F.struct(F.col("processing_dttm").cast("decimal(38,0)"), F.col("processing_dttm"))
    return reduce(DataFrame.unionByName, named).groupBy(
        "subject_code", F.col("concept.class_uri").alias("class_uri"),
        F.col("concept.ontology_uri").alias("ontology_uri"),
    ).agg(
        F.sum("specimen_rows").alias("specimen_rows"),
        F.sum("visit_rows").alias("visit_rows"),
        F.min(arrival)["processing_dttm"].alias("first_ts"),
        F.max(arrival)["processing_dttm"].alias("last_ts"),
    )


def withdrawal_impact(values: DataFrame, keys: list[str], vocab: Vocabulary) -> DataFrame:
    """What each group of `keys` loses if an ontology is withdrawn from the vocabulary.

    `values` has the keys, `field_value` and `frequency`. Ontologies are scored independently, so a
    value falls back to its second-best ontology; one annotation of all values answers for every
    ontology. Output: keys, ontology_uri, explained_rows, lost_rows, dominant_before, dominant_after.
    """
    grain = [*keys, "field_value", "frequency"]
    scores = ontology_scores(values, "field_value", grain, vocab)
    best = Window.partitionBy(*grain).orderBy(F.col("score").desc(), "ontology_uri")
    ranked = scores.withColumn("place", F.row_number().over(best)).where("place <= 2")
    choices = ranked.groupBy(*grain).agg(
        F.max(F.when(F.col("place") == 1, F.col("ontology_uri"))).alias("ontology_uri"),
        F.max(F.when(F.col("place") == 2, F.col("ontology_uri"))).alias("next_uri"))
    # From here on there is one row per group and pair of ontologies.
    moves = choices.groupBy(*keys, "ontology_uri", "next_uri").agg(
        F.sum("frequency").alias("rows")).checkpoint()
    totals = moves.groupBy(*keys, "ontology_uri").agg(
        F.sum("rows").alias("explained_rows"),
        F.coalesce(F.sum(F.when(F.col("next_uri").isNull(), F.col("rows"))), F.lit(0)).alias("lost_rows"))
    # Without an ontology, a group's winner is the best of the others or one that gains its rows.
    order = Window.partitionBy(*keys).orderBy(F.col("explained_rows").desc(), "ontology_uri")
    leaders = totals.withColumn("place", F.row_number().over(order)).where("place <= 2").select(
        *keys, "place", F.col("ontology_uri").alias("rival"), F.col("explained_rows").alias("rival_rows"))
    others = totals.select(*keys, "ontology_uri").join(leaders.drop("place"), keys).where(
        "rival != ontology_uri")
    held = totals.select(*keys, F.col("ontology_uri").alias("rival"), F.col("explained_rows").alias("held"))
    gaining = moves.where("next_uri is not null").withColumnRenamed("next_uri", "rival").join(
        held, [*keys, "rival"], "left").select(
        *keys, "ontology_uri", "rival", (F.col("rows") + F.coalesce("held", F.lit(0))).alias("rival_rows"))
    after = others.unionByName(gaining).groupBy(*keys, "ontology_uri").agg(
        F.min(F.struct(-F.col("rival_rows"), F.col("rival")))["rival"].alias("dominant_after"))
    before = leaders.where("place = 1").select(*keys, F.col("rival").alias("dominant_before"))
    return totals.join(before, keys).join(after, [*keys, "ontology_uri"], "left")


def ontology_withdrawal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each column of both feeds would lose if an ontology were withdrawn."""
    t = Tables(spark, tables_dir)
    shared_dir(spark)
    cells = reduce(DataFrame.unionByName, [
        columns.value_cells(t.feed(name)).withColumn("feed_name", F.lit(name)) for name in FEEDS])
    keys = ["feed_name", "field_name"]
    values = cells.where(~is_blank(F.col("field_value"))).groupBy(*keys, "field_value").agg(
        F.count(F.lit(1)).alias("frequency"))
    return withdrawal_impact(values, keys, t.vocab).select(
        "ontology_uri", *keys, "explained_rows", "lost_rows", "dominant_before", "dominant_after")


def cache_coverage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per feed and batch, how many of the keys it asked for had an answer at once, later or never.

    Any body is an answer, also an empty or broken one; repeated requests count from the first.
    """
    asked = requests.groupBy("feed_name", "processing_dttm", "key").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("requested_at"))
    answers = responses.where("body is not null").groupBy("key").agg(
        F.min("fetched_at").alias("answered_at"))

    def keys_where(condition: Column) -> Column:
        return F.count(F.when(condition, F.lit(1)))

    counted = asked.join(answers, "key", "left").groupBy("feed_name", "processing_dttm").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("keys"),
        keys_where(F.col("answered_at") <= F.col("requested_at")).alias("cached_keys"),
        keys_where(F.col("answered_at") > F.col("requested_at")).alias("later_keys"),
        keys_where(F.col("answered_at").isNull()).alias("unanswered_keys"))
    return counted.withColumn("coverage", F.col("cached_keys") / F.col("keys"))


def lookup_cache_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the service cache served each batch's lookups."""
    t = Tables(spark, tables_dir)
    return cache_coverage(t.table("lookup_requests"), t.table("recommender_responses"))
