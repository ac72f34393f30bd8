"""Quality reports and service-cache jobs over a folder of tables.

Same conventions as `ontograde.plans.jobs`: each job takes (spark, tables_dir) plus optional
parameters and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontograde.functions.text import is_blank
from ontograde.operators import columns, dictionary, dominance, indicators, reports, responses
from ontograde.operators.vocabulary import annotate, annotate_hits, without_hits
from ontograde.plans.jobs import EXAMPLE_BATCH, FEEDS, SPECIMEN, VISIT, Tables
from ontograde.sources.store import fresh_store

RESPONSE_TABLES = {
    "recommender": "recommender_responses",
    "class": "class_responses",
    "ontology": "ontology_responses",
}


def _batch_profile(t: Tables, batch: str | None, feed: str = SPECIMEN):
    """Dictionary, dominant ontology, valid and partial rows of one batch (all when None); the
    dictionary is checkpointed since all four read it."""
    d = t.stored_dictionary(batch, feed)
    dom = dominance.dominant_ontology(d)
    valid = indicators.valid_match(d, dom)
    partial = indicators.partial_match(d, valid)
    return d, dom, valid, partial


# -- completeness and frequency reports ------------------------------------------------------


def column_null_blank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and profiled column: rows, NULLs, empties, blank-like and distinct values."""
    feed = Tables(spark, tables_dir).feed()
    return reports.null_blank_profile(columns.value_frequencies(feed)).select(
        "ts", "field_name", "rows", "nulls", "empties", "blank_like", "distinct_values"
    )


def top_values_per_column(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent non-blank values of each profiled column over the whole feed."""
    hist = reports.feed_histogram(Tables(spark, tables_dir).feed())
    return reports.top_values(hist, k).select(
        "field_name", "rank", "field_value", F.col("frequency").cast("long")
    )


def vocabulary_gap_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent unmatched values of columns that otherwise match the vocabulary."""
    t = Tables(spark, tables_dir)
    hist = reports.feed_histogram(t.feed())
    keys = ["field_name", "field_value", "frequency"]
    hits = annotate_hits(hist, "field_value", keys, t.vocab).select(*keys).distinct()
    unmatched = hist.join(hits, keys, "left_anti")
    qualifying = hits.select("field_name").distinct()
    gaps = unmatched.join(qualifying, "field_name", "left_semi")
    return reports.top_values(gaps, k).select(
        "field_name", "rank", "field_value", F.col("frequency").cast("long")
    )


def repeated_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows, distinct rows, exact repeats and records re-sent from earlier batches."""
    feed = Tables(spark, tables_dir).feed()
    copies = feed.groupBy("processing_dttm", *reports.row_digest(feed)).agg(F.count(F.lit(1)).alias("n"))
    per_batch = copies.groupBy(F.col("processing_dttm").alias("ts")).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    seen = feed.select("record_id", F.col("processing_dttm").alias("ts")).distinct()
    first = seen.groupBy("record_id").agg(
        F.min(F.col("ts").cast("double")).alias("first_ts")
    )
    resent = (
        seen.join(first, "record_id")
        .where(F.col("ts").cast("double") > F.col("first_ts"))
        .groupBy("ts")
        .agg(F.count(F.lit(1)).cast("long").alias("resent_records"))
    )
    return per_batch.join(resent, "ts", "left").select(
        "ts", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.coalesce("resent_records", F.lit(0)).cast("long").alias("resent_records"),
    )


# -- semantic reports -------------------------------------------------------------------------


def column_semantic_coverage(spark: SparkSession, tables_dir: str,
                             batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Per profiled column of a batch: the share of non-blank rows whose value matched."""
    t = Tables(spark, tables_dir)
    rows = t.batch(batch)
    d, dom, valid, _ = _batch_profile(t, batch)
    freqs = columns.value_frequencies(rows)
    return reports.coverage(spark, freqs, d, dom, valid, columns.profiled_names(rows.schema))


def feed_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality summary row per batch of specimen_valid, from the profile of every batch."""
    t = Tables(spark, tables_dir)
    feed = t.feed()
    n_profiled = len(columns.profiled_names(feed.schema))
    d, dom, valid, partial = _batch_profile(t, None)
    rows = feed.groupBy(F.col("processing_dttm").alias("ts")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    dict_stats = d.groupBy("ts").agg(
        F.countDistinct("field_name").cast("int").alias("matched_columns"),
        F.count(F.lit(1)).cast("long").alias("dictionary_values"),
    )

    def indicator_stats(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("processing_dttm").alias("ts")).agg(
            F.count(F.lit(1)).cast("long").alias(f"{name}_values"),
            F.sum("frequency").cast("long").alias(f"{name}_rows"),
        )

    zero = F.lit(0).cast("long")
    out = (
        rows.join(dict_stats, "ts", "left")
        .join(indicator_stats(valid, "valid"), "ts", "left")
        .join(indicator_stats(partial, "partial"), "ts", "left")
    )
    matched = F.coalesce("matched_columns", F.lit(0)).cast("int")
    vr = F.coalesce("valid_rows", zero)
    pr = F.coalesce("partial_rows", zero)
    return out.select(
        "ts", "rows",
        F.lit(n_profiled).cast("int").alias("profiled_columns"),
        matched.alias("matched_columns"),
        (F.lit(n_profiled) - matched).cast("int").alias("no_match_columns"),
        F.coalesce("dictionary_values", zero).alias("dictionary_values"),
        F.coalesce("valid_values", zero).alias("valid_values"),
        F.coalesce("partial_values", zero).alias("partial_values"),
        vr.alias("valid_rows"),
        pr.alias("partial_rows"),
        F.when(vr + pr > 0, vr / (vr + pr)).cast("double").alias("valid_share"),
    )


def dominant_ontology_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose dominant ontology differs from that of the batch just before."""
    t = Tables(spark, tables_dir)
    feed = t.feed()
    ordered = columns.batch_ids(feed)
    pairs = spark.createDataFrame(
        list(zip(ordered[1:], ordered[:-1])), "ts string, previous_ts string"
    )
    dom = dominance.dominant_ontology(t.stored_dictionary(None)).select(
        "ts", "field_name", "ontology_uri"
    )
    cur = pairs.join(dom, "ts")
    prev = pairs.join(
        dom.select(
            F.col("ts").alias("previous_ts"), "field_name",
            F.col("ontology_uri").alias("previous_ontology_uri"),
        ),
        "previous_ts",
    )
    both = cur.join(prev, ["ts", "previous_ts", "field_name"], "full_outer")
    return both.where(
        ~F.col("ontology_uri").eqNullSafe(F.col("previous_ontology_uri"))
    ).select("field_name", "ts", "previous_ts", "ontology_uri", "previous_ontology_uri")


def schema_instance_agreement(spark: SparkSession, tables_dir: str,
                              batch: str = EXAMPLE_BATCH) -> DataFrame:
    """What each column's name means next to what its values mean."""
    t = Tables(spark, tables_dir)
    names = dictionary.schema_dictionary(spark, t.feed().schema, t.vocab, SPECIMEN, batch).select(
        "field_name", F.col("ontology_uri").alias("name_ontology_uri")
    )
    values = dominance.dominant_ontology(t.dictionary(batch)).select(
        "field_name", F.col("ontology_uri").alias("value_ontology_uri")
    )
    both = names.join(values, "field_name", "full_outer")
    agree = F.coalesce(F.col("name_ontology_uri") == F.col("value_ontology_uri"), F.lit(False))
    return both.select("field_name", "name_ontology_uri", "value_ontology_uri",
                       agree.alias("agree"))


def cross_feed_column_alignment(spark: SparkSession, tables_dir: str,
                                batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Column pairs across the two feeds dominated by the same ontology in one batch."""
    t = Tables(spark, tables_dir)
    spec = dominance.dominant_ontology(t.dictionary(batch, SPECIMEN)).select(
        F.col("field_name").alias("specimen_field"), "ontology_uri"
    )
    visit = dominance.dominant_ontology(t.dictionary(batch, VISIT)).select(
        F.col("field_name").alias("visit_field"), "ontology_uri"
    )
    return spec.join(visit, "ontology_uri").select("specimen_field", "visit_field", "ontology_uri")


def concept_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each concept is chosen by the feeds' values, over all batches."""
    t = Tables(spark, tables_dir)
    hists = None
    for name in FEEDS:
        h = reports.feed_histogram(t.feed(name)).withColumn("feed_name", F.lit(name))
        hists = h if hists is None else hists.unionByName(h)
    keys = ["feed_name", "field_name", "field_value", "frequency"]
    best = annotate(hists, "field_value", keys, t.vocab)
    return best.groupBy("class_uri", "ontology_uri").agg(
        F.sum("frequency").cast("long").alias("rows"),
        F.countDistinct("field_value").cast("long").alias("distinct_values"),
        F.countDistinct("feed_name", "field_name").cast("int").alias("columns"),
    )


def ontology_coverage_summary(spark: SparkSession, tables_dir: str,
                              batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Per ontology of the catalog: columns it dominates and rows it explains in one batch."""
    t = Tables(spark, tables_dir)
    dicts = [t.stored_dictionary(batch, name) for name in FEEDS]
    d = dicts[0].unionByName(dicts[1])
    dom = dominance.dominant_ontology(d)
    valid_rows = indicators.in_dominant(indicators.preferred_only(d), dom)
    f = F.col("frequency")
    dominated = dom.groupBy("ontology_uri").agg(F.count(F.lit(1)).alias("dominated_columns"))
    matched = d.groupBy("ontology_uri").agg(F.sum(f).alias("matched_rows"))
    valid = valid_rows.groupBy("ontology_uri").agg(F.sum(f).alias("valid_rows"))
    catalog = t.table("ontology_catalog").select("ontology_uri", "ontology_name")
    out = (
        catalog.join(dominated, "ontology_uri", "left")
        .join(matched, "ontology_uri", "left")
        .join(valid, "ontology_uri", "left")
    )
    from ontograde.functions.text import clean_ontology_name

    return out.select(
        "ontology_uri",
        clean_ontology_name(F.col("ontology_name")).alias("ontology_name"),
        F.coalesce("dominated_columns", F.lit(0)).cast("int").alias("dominated_columns"),
        F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
    )


def case_variant_values(spark: SparkSession, tables_dir: str,
                        batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Partial matches that fail validity only through letter case or surrounding spaces."""
    d, dom, _, partial = _batch_profile(Tables(spark, tables_dir), batch)
    r = reports.partial_reasons(partial, d, dom)
    return r.where(
        (F.col("preferred_type") == "PREF")
        & (F.col("ontology_uri") == F.col("dominant_uri"))
        & (F.col("field_value") != F.col("preferred_label"))
        & (reports.normal_form(F.col("field_value"))
           == reports.normal_form(F.col("preferred_label")))
    ).select("field_name", "field_value", "preferred_label", "frequency")


def partial_match_reasons(spark: SparkSession, tables_dir: str,
                          batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Why each partial match of a batch is not valid."""
    d, dom, _, partial = _batch_profile(Tables(spark, tables_dir), batch)
    return reports.partial_reasons(partial, d, dom).select(
        "field_name", "field_value", "frequency", "reason"
    )


def row_match_status(spark: SparkSession, tables_dir: str,
                     batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Per row of a batch: valid, partial, unmatched and blank profiled cells."""
    t = Tables(spark, tables_dir)
    _, _, valid, partial = _batch_profile(t, batch)
    return reports.row_status(t.batch(batch), valid, partial)


def near_miss_values(spark: SparkSession, tables_dir: str, min_length: int = 5) -> DataFrame:
    """Unmatched values one typing error away from a vocabulary phrase of 5+ characters."""
    t = Tables(spark, tables_dir)
    hist = reports.feed_histogram(t.feed(), string_only=True)
    values = hist.withColumn("norm", reports.normal_form(F.col("field_value")))
    phrases = (
        t.vocab.phrases.select("class_uri", "phrase", F.lower("phrase").alias("lp"))
        .where(F.length("lp") >= min_length)
        .distinct()
    )
    # Few values are near a phrase, so these are found first and only they are matched.
    pairs = without_hits(reports.one_edit_pairs(values, phrases), "field_value", ["field_value"], t.vocab)
    return pairs.select(
        "field_name", "field_value", "class_uri", "phrase", F.col("frequency").cast("long")
    ).distinct()


def validate_batch_request(spark: SparkSession, tables_dir: str, feed_name: str = SPECIMEN,
                           batch: str | None = EXAMPLE_BATCH) -> DataFrame:
    """The checks run before a profile writes anything, one row per check."""
    from ontograde.plans.profile import request_checks

    return request_checks(spark, Tables(spark, tables_dir).feed(), feed_name, batch)


# -- service cache -----------------------------------------------------------------------------


def decode_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One annotation per looked-up term from the cached recommendation bodies."""
    return responses.decode_recommendations(
        Tables(spark, tables_dir).table("recommender_responses")
    )


def decode_class_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concept rows from the cached class bodies."""
    return responses.decode_class_details(Tables(spark, tables_dir).table("class_responses"))


def decode_ontology_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ontology display names from the cached ontology bodies."""
    return responses.decode_ontology_names(Tables(spark, tables_dir).table("ontology_responses"))


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached answers that failed or cannot be decoded, written to a quarantine table."""
    t = Tables(spark, tables_dir)
    bad = None
    for source, table in RESPONSE_TABLES.items():
        q = responses.quarantine(t.table(table), source)
        bad = q if bad is None else bad.unionByName(q)
    store = fresh_store(spark, "quarantine")
    schema = bad.schema
    store.write("quarantine", bad.withColumn("ts", F.lit("all")), "responses", ["all"])
    return store.read("quarantine", schema.add("ts", "string")).drop("ts")


def response_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of the recommendation cache."""
    return responses.fetch_health(Tables(spark, tables_dir).table("recommender_responses"))


def pending_lookup_keys(spark: SparkSession, tables_dir: str,
                        batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Distinct non-blank values of a batch with no successful cached answer."""
    t = Tables(spark, tables_dir)
    cells = columns.value_cells(t.batch(batch))
    keys = cells.where(~is_blank(F.col("field_value"))).select(F.col("field_value").alias("key"))
    return responses.pending_keys(keys, t.table("recommender_responses"))


def _response_dictionary(t: Tables, batch: str, feed: str = SPECIMEN) -> DataFrame:
    freqs = columns.value_frequencies(t.batch(batch, feed), nonblank=True)
    return responses.dictionary_from_responses(
        freqs,
        responses.decode_recommendations(t.table("recommender_responses")),
        responses.decode_class_details(t.table("class_responses")),
        responses.decode_ontology_names(t.table("ontology_responses")),
        feed,
    )


def profile_from_responses(spark: SparkSession, tables_dir: str,
                           batch: str = EXAMPLE_BATCH) -> DataFrame:
    """A batch's instance dictionary built from cached service answers."""
    return _response_dictionary(Tables(spark, tables_dir), batch)


def route_disagreement(spark: SparkSession, tables_dir: str,
                       batch: str = EXAMPLE_BATCH) -> DataFrame:
    """Dictionary rows where the vocabulary route and the cached answers disagree."""
    t = Tables(spark, tables_dir)
    keys = ["field_name", "field_value"]
    vocab = t.dictionary(batch).select(
        *keys, F.col("frequency").alias("vocab_frequency"),
        F.col("ontology_uri").alias("vocab_ontology_uri"),
        F.col("preferred_type").alias("vocab_type"),
        F.col("preferred_label").alias("vocab_label"),
    )
    cache = _response_dictionary(t, batch).select(
        *keys, F.col("frequency").alias("cache_frequency"),
        F.col("ontology_uri").alias("cache_ontology_uri"),
        F.col("preferred_type").alias("cache_type"),
        F.col("preferred_label").alias("cache_label"),
    )
    both = vocab.join(cache, keys, "full_outer")
    same = (
        F.col("vocab_ontology_uri").eqNullSafe(F.col("cache_ontology_uri"))
        & F.col("vocab_type").eqNullSafe(F.col("cache_type"))
        & F.col("vocab_label").eqNullSafe(F.col("cache_label"))
    )
    return both.where(~same).select(
        *keys,
        F.coalesce("vocab_frequency", "cache_frequency").cast("long").alias("frequency"),
        "vocab_ontology_uri", "vocab_label", "cache_ontology_uri", "cache_label",
    )


def merge_response_cache(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Upserts the fetch results, oldest day first, into a stored cache with one current answer
    per key; merges the first day again to show that re-merging changes nothing."""
    from ontograde.plans.cache import ResponseCache

    t = Tables(spark, tables_dir)
    fetched = t.table("recommender_responses")
    cache = ResponseCache(fresh_store(spark, "cache"), buckets)
    days = [
        r.d for r in fetched.select(responses.utc_date(F.col("fetched_at")).alias("d"))
        .distinct().orderBy("d").collect()
    ]
    step = max(1, len(days) // 4)
    for i in range(0, len(days), step):
        chunk = days[i:i + step]
        cache.merge(fetched.where(responses.utc_date(F.col("fetched_at")).isin(chunk)))
    cache.merge(fetched.where(responses.utc_date(F.col("fetched_at")).isin(days[:step])))
    return cache.read()


# -- estimates ---------------------------------------------------------------------------------


def approx_distinct_values_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every profiled column of both feeds."""
    from ontograde.operators.estimates import approx_distinct

    t = Tables(spark, tables_dir)
    out = None
    for name in FEEDS:
        cells = columns.value_cells(t.feed(name)).withColumn("feed_name", F.lit(name))
        est = approx_distinct(cells, ["feed_name", "field_name"])
        out = est if out is None else out.unionByName(est)
    return out.select("feed_name", "field_name", "estimated_distinct")


def approx_heavy_values(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Values filling at least 1% of a column of specimen_valid, with their counts."""
    from ontograde.operators.estimates import heavy_values

    cells = columns.value_cells(Tables(spark, tables_dir).feed())
    return heavy_values(cells, share).select("field_name", "field_value", "estimated_count")


def sampled_dominant_ontology(spark: SparkSession, tables_dir: str, batch: str = EXAMPLE_BATCH,
                              fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Each column's dominant ontology estimated from a row sample of one batch."""
    from ontograde.operators.estimates import sample_rows

    t = Tables(spark, tables_dir)
    sample = sample_rows(t.batch(batch), fraction, seed)
    d = dictionary.instance_dictionary(sample, t.vocab, SPECIMEN)
    return dominance.dominant_with_totals(d).select(
        "field_name", "ontology_uri",
        (F.col("total_sum") / F.lit(fraction)).cast("double").alias("estimated_total"),
    )


def approx_column_coverage(spark: SparkSession, tables_dir: str, batch: str = EXAMPLE_BATCH,
                           min_rows: int = 1000, sample_target: int = 40000,
                           seed: int = 17) -> DataFrame:
    """Share of non-blank rows whose value matches the vocabulary, per column with at least
    `min_rows` non-blank rows. Each column has its own sampling rate, for about `sample_target` of its
    values, so a sparse column doesn't make the others read more."""
    from ontograde.operators.estimates import nonblank_counts

    t = Tables(spark, tables_dir)
    rows = t.batch(batch)
    counts = {r.field_name: r.nonblank_rows for r in nonblank_counts(rows).collect()}
    qualifying = sorted(n for n, c in counts.items() if c >= min_rows)
    if not qualifying:
        return spark.createDataFrame([], "field_name string, estimated_coverage double")
    rates = F.create_map(*[F.lit(x) for n in qualifying for x in (n, min(1.0, sample_target / counts[n]))])
    freqs = columns.value_frequencies(
        rows, nonblank=True, cells=F.rand(seed) < F.coalesce(rates[F.col("field_name")], F.lit(0.0)))
    matched = dictionary.dictionary_from_frequencies(freqs, t.vocab, SPECIMEN)
    m = matched.groupBy("field_name").agg(F.sum("frequency").alias("matched"))
    n = freqs.groupBy("field_name").agg(F.sum("frequency").alias("nonblank"))
    names = spark.createDataFrame([(q,) for q in qualifying], "field_name string")
    return (
        names.join(n, "field_name", "left")
        .join(m, "field_name", "left")
        .select(
            "field_name",
            (F.coalesce("matched", F.lit(0)) / F.col("nonblank")).cast("double")
            .alias("estimated_coverage"),
        )
    )


def shared_phrase_concept_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts linked, directly or through others, by sharing a phrase."""
    from ontograde.operators.groups import shared_phrase_groups
    from ontograde.operators.vocabulary import vocabulary_phrases
    from ontograde.sources.store import shared_dir

    shared_dir(spark)
    return shared_phrase_groups(vocabulary_phrases(Tables(spark, tables_dir).table("concept_terms")))


def learned_value_concept_matcher(spark: SparkSession, tables_dir: str,
                                  min_probability: float = 0.5) -> DataFrame:
    """Unmatched values of specimen_valid's text columns matched to concepts by a model trained
    on misspellings of the vocabulary: field_name, field_value, frequency, class_uri,
    ontology_uri, phrase, probability."""
    from ontograde.operators.similarity import train

    t = Tables(spark, tables_dir)
    hist = reports.feed_histogram(t.feed(), string_only=True)
    keys = ["field_name", "field_value", "frequency"]
    hits = annotate_hits(hist, "field_value", keys, t.vocab).select(*keys).distinct()
    unmatched = hist.join(hits, keys, "left_anti")
    matcher = train(t.vocab.phrases)
    return matcher.match(unmatched, "field_value", keys, min_probability)


def fetch_service_responses(spark: SparkSession, tables_dir: str, fetch=None,
                            buckets: int = 16) -> DataFrame:
    """Answers every non-blank value of specimen_valid that the recommendation cache lacks, and the
    classes and ontologies named by the answers: kind, key, body, error, fetched_at.

    `fetch(kind, key)` calls the service (see `plans.cache.fill_caches`). Without it nothing leaves the
    cluster: the answers come from the local vocabulary, concepts and ontology catalog, and are stored
    apart from the caches, so the keys stay pending for a real service.
    """
    from ontograde.plans.cache import ResponseCache, answer_locally, fill_caches
    from ontograde.sources.service import concept_answers, ontology_answers, vocabulary_answers

    t = Tables(spark, tables_dir)
    cells = columns.value_cells(t.feed())
    keys = cells.where(~is_blank(F.col("field_value"))).select(F.col("field_value").alias("key"))
    store = fresh_store(spark, "fetched")
    if fetch is None:
        return answer_locally(
            store, keys, {kind: t.table(table) for kind, table in RESPONSE_TABLES.items()}, {
                "recommender": lambda pending: vocabulary_answers(pending, t.vocab),
                "class": lambda pending: concept_answers(pending, t.table("concept_terms")),
                "ontology": lambda pending: ontology_answers(pending, t.table("ontology_catalog")),
            })
    for kind, table in RESPONSE_TABLES.items():
        ResponseCache(store, buckets, kind).merge(t.table(table))
    return fill_caches(store, keys, fetch, buckets)
