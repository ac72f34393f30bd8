"""Vocabulary matching: which concepts occur, as whole words, in which texts.

The vocabulary (`concepts`: class_uri, ontology_uri, pref_label, definitions, synonyms; and
`ontologies`: ontology_uri, ontology_name) becomes a table of tokenised phrases. Matching any
table of texts against it is a pair of equi-joins, never a cross join:

1. every token position of a text is joined with the phrases' first tokens, which tells how many
   following tokens can still complete a phrase there;
2. only those n-grams are built and joined with the phrases on their space-joined tokens.

Both joins broadcast the vocabulary when its size is checked to be small, so the texts are never
shuffled for matching. Scores and the top-1 pick are aggregations and a window keyed by the text's own
key, which Spark can run without a further exchange when the input is already partitioned by that key.

A larger vocabulary is joined by shuffling. Then a token position carries only a digest of its text and
the few tokens that the longest phrase could cover, and only positions whose token starts some phrase
are moved, so the work grows with the length of a text and not with its square. The annotations are
joined back to the texts by digest. `Vocabulary.keep_in_buckets` stores the vocabulary by join key, so
that it isn't shuffled itself.

Scoring follows the coverage idea of ontology recommenders: each token position counts once, with
the best weight among the hits of that ontology that cover it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontograde.functions.text import (
    clean_ontology_name,
    instance_description,
    is_profiled,
    join_synonyms,
    qcol,
    schema_description,
    tokens,
    tokens_text,
)
from ontograde.operators.words import WordFilter
from ontograde.sources.partitions import shuffle_partitions

# Hit weights: a preferred-label hit weighs 10 and a synonym hit 5, plus 3 when the phrase has
# two or more tokens.
PREF_WEIGHT = 10
SYN_WEIGHT = 5
MULTI_WORD_BONUS = 3

# Largest vocabulary, in bytes of text, whose derived tables are broadcast to every executor; above
# it the matching joins shuffle instead.
MAX_BROADCAST_BYTES = 256 << 20
# What a derived row takes besides its texts.
ROW_BYTES = 64

# A column repeats its values when at most this share of its filled cells in the first rows is distinct.
REPEATING_SHARE = 0.2
FIRST_ROWS = 10_000

# Types whose values, written as text, have no tokens but numbers.
DIGIT_TYPES = (T.LongType, T.ShortType, T.ByteType, T.DateType, T.TimestampType, T.TimestampNTZType)

HIT_COLUMNS = ["start", "n_tokens", "class_uri", "ontology_uri", "match_type", "phrase"]


def distinct_concepts(concepts: DataFrame) -> DataFrame:
    """One row per class_uri; repeated rows of one class are identical copies."""
    return concepts.dropDuplicates(["class_uri"])


def vocabulary_phrases(concepts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every preferred label (PREF) and synonym (SYN) as a tokenised phrase.

    Columns: class_uri, ontology_uri, match_type, phrase, tokens_text, n_tokens. Phrases
    without tokens are dropped. `deduplicated` says `concepts` already has one row per class.
    """
    c = concepts if deduplicated else distinct_concepts(concepts)
    pref = c.select(
        "class_uri", "ontology_uri", F.lit("PREF").alias("match_type"),
        F.col("pref_label").alias("phrase"),
    )
    syn = c.select(
        "class_uri", "ontology_uri", F.lit("SYN").alias("match_type"),
        F.explode("synonyms").alias("phrase"),
    )
    phrases = pref.unionByName(syn).where(F.col("phrase").isNotNull()).distinct()
    return (
        phrases.withColumn("phrase_tokens", tokens(F.col("phrase")))
        .select(
            "class_uri", "ontology_uri", "match_type", "phrase",
            F.array_join("phrase_tokens", " ").alias("tokens_text"),
            F.size("phrase_tokens").cast("int").alias("n_tokens"),
        )
        .where(F.col("n_tokens") > 0)
    )


def concept_reference(concepts: DataFrame, ontologies: DataFrame,
                      deduplicated: bool = False) -> DataFrame:
    """One lookup row per concept as dictionary rows show it.

    Columns: class_uri, ontology_uri, ontology_name, pref_label, instance_description,
    schema_description, synonyms. The join to the ontology names is left to adaptive execution,
    which broadcasts the names when their measured size is small.
    """
    names = ontologies.select(
        "ontology_uri", F.col("ontology_name").alias("raw_ontology_name")
    ).dropDuplicates(["ontology_uri"])
    c = concepts if deduplicated else distinct_concepts(concepts)
    return (
        c.join(names, "ontology_uri", "left")
        .select(
            "class_uri",
            "ontology_uri",
            clean_ontology_name(F.col("raw_ontology_name")).alias("ontology_name"),
            "pref_label",
            instance_description(F.col("definitions"), F.col("pref_label")).alias(
                "instance_description"
            ),
            schema_description(F.col("definitions")).alias("schema_description"),
            join_synonyms(F.col("synonyms")).alias("synonyms"),
        )
    )


class Vocabulary:
    """The matching side of annotation, derived once from the concept and ontology tables.

    Whether the derived tables are broadcast is decided once, from an upper bound on their bytes
    computed by a single aggregate over `concepts`.
    """

    def __init__(self, concepts: DataFrame, ontologies: DataFrame,
                 max_broadcast_bytes: int = MAX_BROADCAST_BYTES):
        self.concepts = concepts
        self.ontologies = ontologies
        self.max_broadcast_bytes = max_broadcast_bytes
        self._small: bool | None = None
        self._cached: list[DataFrame] = []

    @property
    def small(self) -> bool:
        """Whether every vocabulary-derived table has at most `max_broadcast_bytes` bytes. A phrase
        row holds its text twice, its tokens and both uris."""
        if self._small is None:
            length = lambda text: F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
            phrases = 1 + F.greatest(F.coalesce(F.size("synonyms"), F.lit(0)), F.lit(0))
            texts = length(F.col("pref_label")) + length(F.array_join("synonyms", " ")) + length(
                F.array_join("definitions", " "))
            uris = length(F.col("class_uri")) + length(F.col("ontology_uri")) + ROW_BYTES
            bound = self.concepts.agg(F.sum(2 * texts + phrases * uris).alias("bytes")).first()["bytes"]
            self._small = (bound or 0) <= self.max_broadcast_bytes
        return self._small

    def _maybe_broadcast(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df

    @cached_property
    def distinct(self) -> DataFrame:
        """One row per concept; cached when small (rebuilt from the vocabulary if an executor is
        lost), so the derived tables below are built from one deduplication."""
        d = distinct_concepts(self.concepts)
        if self.small:
            d = d.cache()
            self._cached.append(d)
        return d

    def release(self) -> None:
        """Drops the cached derived tables."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    @cached_property
    def first_words(self) -> WordFilter:
        """A small filter of the words that phrases start with."""
        return WordFilter.of(vocabulary_phrases(self.distinct, deduplicated=True))

    @cached_property
    def version(self) -> str:
        """A digest of all phrases and their concepts. Vocabularies that annotate alike have the same."""
        columns = ["class_uri", "ontology_uri", "match_type", "phrase"]
        digest = [F.hex(F.expr(f"bit_xor(xxhash64({seed}, {', '.join(columns)}))")) for seed in (1, 2)]
        phrases = vocabulary_phrases(self.distinct, deduplicated=True)
        return (phrases.agg(F.concat_ws("_", *digest).alias("version")).first().version or "empty").lower()

    def keep_in_buckets(self, database: str, buckets: int | None = None) -> None:
        """Stores the phrases as tables of `database`, in buckets by the keys that texts are joined on,
        for a vocabulary too large to broadcast. Tables of the same version are used as they are."""
        spark = self.concepts.sparkSession
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        for name, key in (("phrases", "tokens_text"), ("first_tokens", "first_token")):
            table = f"`{database}`.`{name}_{self.version}`"
            if not spark.catalog.tableExists(table):
                getattr(self, name).write.bucketBy(count, key).sortBy(key).saveAsTable(table)
            self.__dict__[name] = spark.table(table)

    def annotated(self, texts: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """One annotation for each text row that has one; see `annotate`."""
        return annotate(texts, text_col, keys, self)

    def relevant_cells(self, feed: DataFrame) -> Column | None:
        """A condition on the cells (field_name, field_value) of `feed` that drops only cells without any
        annotation, or None to keep them all. Ids, times and numbers hardly ever hold a word that starts a
        phrase, so they are dropped before they are counted and moved. Cells of columns that repeat few values
        are all kept: counting them first leaves few texts to look at."""
        return F.col("field_name").isin(self._repeating(feed)) | self.first_words.may_match(F.col("field_value"))

    def _repeating(self, feed: DataFrame) -> list[str]:
        """The columns whose values repeat often, judged by the first rows. This only decides where their cells
        are looked at, never which annotations they get."""
        names = self.relevant_columns(feed)
        distinct = [(F.approx_count_distinct(qcol(n)) <= REPEATING_SHARE * F.count(qcol(n))).alias(str(i))
                    for i, n in enumerate(names)]
        repeats = feed.select(*[qcol(n) for n in names]).limit(FIRST_ROWS).agg(*distinct).first() if names else []
        return [name for name, often in zip(names, repeats, strict=True) if often]

    def relevant_columns(self, feed: DataFrame) -> list[str]:
        """The profiled columns of `feed` that can have annotated values. Whole numbers and times are written
        in digits only, so they have none unless a phrase starts with a number."""
        return [f.name for f in feed.schema.fields if is_profiled(f) and (
            self.first_words.has_numbers or not isinstance(f.dataType, DIGIT_TYPES))]

    @cached_property
    def phrases(self) -> DataFrame:
        return self._maybe_broadcast(vocabulary_phrases(self.distinct, deduplicated=True))

    @cached_property
    def ranked_phrases(self) -> DataFrame:
        """The phrases of a small vocabulary with numbers that stand for them in `_best_by_rank`: `place`, in
        the order in which hits with the same start lead, and `ontology`, in the order of the uris."""
        leading = Window.orderBy(F.col("n_tokens").desc(), "match_type", "class_uri", "phrase")
        return F.broadcast(vocabulary_phrases(self.distinct, deduplicated=True).select(
            "*", F.row_number().over(leading).cast("long").alias("place"),
            F.dense_rank().over(Window.orderBy("ontology_uri")).cast("long").alias("ontology")))

    @cached_property
    def first_tokens(self) -> DataFrame:
        """Per first token of some phrase, the most tokens a phrase starting with it has."""
        firsts = vocabulary_phrases(self.distinct, deduplicated=True).groupBy(
            F.substring_index("tokens_text", " ", 1).alias("first_token")
        ).agg(F.max("n_tokens").alias("max_n"))
        return self._maybe_broadcast(firsts)

    @cached_property
    def reference(self) -> DataFrame:
        return self._maybe_broadcast(
            concept_reference(self.distinct, self.ontologies, deduplicated=True)
        )


def _keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def annotate_hits(texts: DataFrame, text_col: str, keys: Sequence[str],
                  vocab: Vocabulary) -> DataFrame:
    """Every whole-word occurrence of a vocabulary phrase in each text.

    `keys` identify a text row (they normally include `text_col`). Output: keys, start (1-based
    first token), n_tokens, class_uri, ontology_uri, match_type, phrase. Case and punctuation
    never matter; texts without tokens give no rows; long texts are matched whole.
    """
    if not vocab.small:
        return _by_digest(texts, keys, _windowed_hits(texts, text_col, keys, vocab))
    return _joined_hits(texts, text_col, keys, vocab, vocab.phrases, HIT_COLUMNS)


def _joined_hits(texts: DataFrame, text_col: str, keys: Sequence[str], vocab: Vocabulary,
                 phrases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The hits of a broadcast vocabulary: keys and `columns`, which are `start` and columns of `phrases`."""
    toks = texts.select(*_keys(keys), tokens(F.col(text_col)).alias("term_tokens"))
    # The outer form keeps Spark from inferring a non-empty-tokens filter and pushing it below
    # the caller's aggregation, which would tokenise every raw cell as well as every text.
    # Texts without tokens give one NULL token, which the inner join below drops.
    positions = toks.select(
        *_keys(keys), "term_tokens",
        F.posexplode_outer("term_tokens").alias("token_pos", "token"),
    )
    starts = positions.join(
        vocab.first_tokens, positions["token"] == vocab.first_tokens["first_token"]
    )
    lengths = starts.select(
        *_keys(keys),
        "term_tokens",
        (F.col("token_pos") + 1).alias("start"),
        F.explode(
            F.sequence(F.lit(1), F.least(F.col("max_n"), F.size("term_tokens") - F.col("token_pos")))
        ).alias("n_tokens"),
    )
    grams = lengths.select(
        *_keys(keys), "start", "n_tokens",
        F.array_join(F.slice("term_tokens", F.col("start"), F.col("n_tokens")), " ").alias("gram"),
    )
    phrases = phrases.withColumnRenamed("tokens_text", "gram")
    return grams.join(phrases, ["gram", "n_tokens"]).select(*_keys(keys), *columns)


def without_hits(texts: DataFrame, text_col: str, keys: Sequence[str], vocab: Vocabulary) -> DataFrame:
    """The text rows in which no vocabulary phrase occurs. Only digests of the others are moved to them."""
    hits = _digest_hits(texts, text_col, keys, vocab).select(*DIGEST).distinct()
    return texts.select("*", *_digest(keys)).join(hits, DIGEST, "left_anti").select(*texts.columns)


DIGEST = ["__high", "__low"]


def _digest(keys: Sequence[str]) -> list[Column]:
    """128 bits that stand for a text row."""
    return [F.xxhash64(F.lit(seed), *_keys(keys)).alias(name) for seed, name in enumerate(DIGEST)]


def _dealt(hits: DataFrame) -> DataFrame:
    """Hits moved to their text's digest, in as many partitions as the session has for shuffles. Spark would
    merge them by their size on disk, but the texts that join them take many times that in memory."""
    return hits.repartition(shuffle_partitions(hits.sparkSession), *DIGEST)


def _by_digest(texts: DataFrame, keys: Sequence[str], found: DataFrame) -> DataFrame:
    """`found` with the keys of the text rows that its digests stand for."""
    rest = [c for c in found.columns if c not in DIGEST]
    return texts.select(*_keys(keys), *_digest(keys)).join(found, DIGEST).select(*_keys(keys), *rest)


def _windowed_hits(texts: DataFrame, text_col: str, keys: Sequence[str], vocab: Vocabulary) -> DataFrame:
    """`annotate_hits` with digests for keys and without a broadcast."""
    words = vocab.first_words
    toks = texts.select(*_digest(keys), tokens(F.col(text_col)).alias("term_tokens"))
    starts = toks.select(*DIGEST, "term_tokens", F.posexplode_outer("term_tokens").alias("token_pos", "token")).where(
        words.may_start(F.col("token"))
    ).select(*DIGEST, "token", (F.col("token_pos") + 1).alias("start"),
             F.slice("term_tokens", F.col("token_pos") + 1, F.lit(max(words.longest, 1))).alias("window"))
    firsts = vocab.first_tokens.select(F.col("first_token").alias("token"), "max_n")
    grams = starts.join(firsts, "token").select(*DIGEST, "start", "window", F.explode(
        F.sequence(F.lit(1), F.least("max_n", F.size("window")))).alias("length"))
    grams = grams.select(*DIGEST, "start", F.array_join(F.slice("window", F.lit(1), F.col("length")), " ").alias("gram"))
    phrases = vocab.phrases.select(
        F.col("tokens_text").alias("gram"), "n_tokens", "class_uri", "ontology_uri", "match_type", "phrase")
    return grams.join(phrases, "gram").select(*DIGEST, *HIT_COLUMNS)


def _digest_hits(texts: DataFrame, text_col: str, keys: Sequence[str], vocab: Vocabulary) -> DataFrame:
    """`annotate_hits` with digests for keys."""
    if not vocab.small:
        return _windowed_hits(texts, text_col, keys, vocab)
    return annotate_hits(texts.select(*_digest(keys), F.col(text_col)), text_col, DIGEST, vocab)


def hit_weight() -> Column:
    base = F.when(F.col("match_type") == "PREF", F.lit(PREF_WEIGHT)).otherwise(F.lit(SYN_WEIGHT))
    bonus = F.when(F.col("n_tokens") >= 2, F.lit(MULTI_WORD_BONUS)).otherwise(F.lit(0))
    return base + bonus


def _covered_positions(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per hit and token position it covers, with the hit's weight and sort key."""
    return hits.select(
        *_keys(keys),
        "ontology_uri",
        F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n_tokens") - 1)).alias("pos"),
        hit_weight().alias("weight"),
        # Leading-hit order: earliest start, most tokens, PREF before SYN, then class and phrase.
        F.struct(
            F.col("start"),
            (-F.col("n_tokens")).alias("neg_tokens"),
            F.col("match_type"),
            F.col("class_uri"),
            F.col("phrase"),
            F.col("n_tokens"),
        ).alias("hit"),
    )


def term_ontology_scores(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per text and ontology: the sum over token positions of the best covering hit weight."""
    per_pos = _covered_positions(hits, keys).groupBy(*keys, "ontology_uri", "pos").agg(
        F.max("weight").alias("weight")
    )
    return per_pos.groupBy(*keys, "ontology_uri").agg(F.sum("weight").cast("int").alias("score"))


def best_annotation(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One annotation per text: the best-covering ontology and its leading hit.

    The ontology has the highest score, ties to the smallest ontology_uri; its leading hit has the
    earliest start, then most tokens, PREF before SYN, smallest class_uri, smallest phrase.
    Output: keys, ontology_uri, class_uri, match_type, matched_text, score.
    """
    per_pos = _covered_positions(hits, keys).groupBy(*keys, "ontology_uri", "pos").agg(
        F.max("weight").alias("weight"), F.min("hit").alias("hit")
    )
    per_onto = per_pos.groupBy(*keys, "ontology_uri").agg(
        F.sum("weight").cast("int").alias("score"), F.min("hit").alias("hit")
    )
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("ontology_uri"))
    return (
        per_onto.withColumn("choice", F.row_number().over(order))
        .where(F.col("choice") == 1)
        .select(
            *_keys(keys),
            "ontology_uri",
            F.col("hit.class_uri").alias("class_uri"),
            F.col("hit.match_type").alias("match_type"),
            F.col("hit.phrase").alias("matched_text"),
            "score",
        )
    )


def annotate(texts: DataFrame, text_col: str, keys: Sequence[str], vocab: Vocabulary) -> DataFrame:
    """`best_annotation` of `annotate_hits`: one row per annotated text row.

    Hits carry a digest for their text row, so that long texts aren't copied, sorted and moved once for
    each of their hits. They are moved once: scoring, choosing and the join all go by digest. With a small
    vocabulary they carry numbers for their phrase and ontology too, which are named at the end."""
    if vocab.small:
        return _best_by_rank(texts, text_col, keys, vocab)
    hits = _dealt(_digest_hits(texts, text_col, keys, vocab))
    return _by_digest(texts, keys, best_annotation(hits, DIGEST))


#: Two whole numbers are compared as one: the first times this, plus the second.
RANKS = 1 << 32


def _best_by_rank(texts: DataFrame, text_col: str, keys: Sequence[str], vocab: Vocabulary) -> DataFrame:
    """`best_annotation` in whole numbers only, which Spark adds up in hash tables without sorting."""
    ranked = vocab.ranked_phrases
    found = _dealt(_joined_hits(texts.select(*_digest(keys), F.col(text_col)), text_col, DIGEST, vocab, ranked.select(
        "tokens_text", "n_tokens", "place", "ontology", hit_weight().alias("weight")),
        ["start", "n_tokens", "place", "ontology", "weight"]))
    covered = found.select(
        *DIGEST, "ontology", "weight", (F.col("start") * F.lit(RANKS) + F.col("place")).alias("hit"),
        F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n_tokens") - 1)).alias("pos"))
    scored = covered.groupBy(*DIGEST, "ontology", "pos").agg(
        F.max("weight").alias("weight"), F.min("hit").alias("hit")
    ).groupBy(*DIGEST, "ontology").agg(F.sum("weight").alias("score"), F.min("hit").alias("hit"))
    choice = F.col("ontology") - F.col("score") * F.lit(RANKS)
    best = scored.groupBy(*DIGEST).agg(F.min_by("hit", choice).alias("hit"), F.min_by("score", choice).alias("score"))
    places = best.select(*DIGEST, F.col("score").cast("int").alias("score"), (F.col("hit") % RANKS).alias("place"))
    names = ranked.select("place", "ontology_uri", "class_uri", "match_type", F.col("phrase").alias("matched_text"))
    return _by_digest(texts, keys, places).join(F.broadcast(names), "place").select(
        *_keys(keys), "ontology_uri", "class_uri", "match_type", "matched_text", "score")


def ontology_scores(texts: DataFrame, text_col: str, keys: Sequence[str], vocab: Vocabulary) -> DataFrame:
    """`term_ontology_scores` of `annotate_hits`, with hits moved and added up by digest as in `annotate`."""
    hits = _dealt(_digest_hits(texts, text_col, keys, vocab))
    return _by_digest(texts, keys, term_ontology_scores(hits, DIGEST))


def name_terms(spark, schema: T.StructType) -> DataFrame:
    """Column names of a schema as lookup texts: (field_name, term), underscores as spaces."""
    rows = [(f.name,) for f in schema.fields]
    names = spark.createDataFrame(rows, "field_name string")
    return names.select("field_name", F.translate("field_name", "_", " ").alias("term"))


__all__ = [
    "Vocabulary",
    "annotate",
    "annotate_hits",
    "best_annotation",
    "concept_reference",
    "name_terms",
    "ontology_scores",
    "term_ontology_scores",
    "tokens_text",
    "vocabulary_phrases",
    "without_hits",
]
