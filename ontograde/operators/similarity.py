"""Learned matching of misspelt or reworded values to concepts.

Candidates: texts are normalised (lower case, single spaces, trimmed); a value and a phrase are
candidates when their normal forms are equal or share a one-character deletion, which covers a
letter dropped, doubled, changed or swapped with its neighbour, and case or spacing variants. This
is an equi-join on deletion keys, so a pair is formed only when the texts are that close, never all
pairs of a group. Every spelling is paired once, however many values and concepts share it.

Scoring: a logistic regression (Spark ML) over features of a pair - bigram Jaccard, token Jaccard,
length ratio, common prefix and equal first letter. It is trained on the vocabulary itself:
rule-made misspellings of each phrase (a letter dropped, doubled, swapped or changed, case and
spacing changed) are positives for their own concept and negatives for the other candidates.
Whole concepts can be held out to measure accuracy on concepts the model never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontograde.functions.text import tokens

FEATURES = ["gram_jaccard", "token_jaccard", "length_ratio", "prefix_share", "same_first"]


def normal_text(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def char_grams(norm: Column) -> Column:
    """Distinct character bigrams of a normalised text, with start and end marks."""
    padded = F.concat(F.lit("^"), norm, F.lit("$"))
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - 1, F.lit(1))),
        lambda i: F.substring(padded, i, 2),
    ))


def deletion_keys(norm: Column) -> Column:
    """The text itself and every text obtained by deleting one of its characters."""
    n = F.length(norm)
    dels = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.substring(norm, F.lit(1), i - 1), F.substring(norm, i + 1, n)),
    )
    return F.array_distinct(F.concat(F.array(norm), dels))


def with_signature(df: DataFrame, text: str) -> DataFrame:
    norm = normal_text(F.col(text))
    return (
        df.withColumn("norm", norm)
        .withColumn("grams", char_grams(F.col("norm")))
        .withColumn("toks", F.array_distinct(tokens(F.col("norm"))))
        .where(F.length("norm") > 0)
    )


def spellings(signed: DataFrame) -> DataFrame:
    """One row per normal form of the rows of `with_signature`."""
    return signed.select("norm", "grams", "toks").dropDuplicates(["norm"])


def candidates(values: DataFrame, phrases: DataFrame) -> DataFrame:
    """Pairs (v_norm, p_norm) of `spellings` that are equal or share a one-character deletion."""
    vk = values.select(F.col("norm").alias("v_norm"), F.explode(deletion_keys(F.col("norm"))).alias("key"))
    pk = phrases.select(F.col("norm").alias("p_norm"), F.explode(deletion_keys(F.col("norm"))).alias("key"))
    return vk.join(pk, "key").select("v_norm", "p_norm").distinct()


def _jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def pair_features(pairs: DataFrame, values: DataFrame, phrases: DataFrame) -> DataFrame:
    v = values.toDF("v_norm", "v_grams", "v_toks")
    p = phrases.toDF("p_norm", "p_grams", "p_toks")
    joined = pairs.join(v, "v_norm").join(p, "p_norm")
    lv, lp = F.length("v_norm"), F.length("p_norm")
    prefix = F.size(F.filter(
        F.sequence(F.lit(1), F.least(lv, lp)),
        lambda i: F.substring("v_norm", 1, i) == F.substring("p_norm", 1, i),
    ))
    return joined.select(
        "*",
        _jaccard(F.col("v_grams"), F.col("p_grams")).alias("gram_jaccard"),
        _jaccard(F.col("v_toks"), F.col("p_toks")).alias("token_jaccard"),
        (F.least(lv, lp) / F.greatest(lv, lp)).cast("double").alias("length_ratio"),
        (prefix / F.greatest(lv, lp)).cast("double").alias("prefix_share"),
        (F.substring("v_norm", 1, 1) == F.substring("p_norm", 1, 1)).cast("double")
        .alias("same_first"),
    )


def misspellings(phrases: DataFrame) -> DataFrame:
    """Rule-made variants of each phrase (5 per phrase): a letter dropped, doubled, swapped with
    the next or changed, and upper case with extra spaces. Positions come from a hash of the
    phrase, so the variants are the same on every run."""
    n = F.length("phrase")
    pos = (F.pmod(F.xxhash64("phrase"), F.greatest(n - 1, F.lit(1))) + 1).cast("int")
    left = F.substring("phrase", F.lit(1), pos - 1)
    ch = F.substring("phrase", pos, 1)
    nxt = F.substring("phrase", pos + 1, 1)
    right = F.expr("substring(phrase, pos + 1)")
    right2 = F.expr("substring(phrase, pos + 2)")
    variants = F.array(
        F.concat(left, right),
        F.concat(left, ch, ch, right),
        F.concat(left, nxt, ch, right2),
        F.concat(left, F.when(ch == "e", "a").otherwise("e"), right),
        F.concat(F.lit("  "), F.upper("phrase"), F.lit(" ")),
    )
    return (
        phrases.where(n >= 4)
        .withColumn("pos", pos)
        .select("class_uri", F.explode(variants).alias("text"))
        .distinct()
    )


@dataclass
class Matcher:
    model: PipelineModel
    phrases: DataFrame

    def match(self, values: DataFrame, text: str, keys: list[str],
              min_probability: float = 0.5) -> DataFrame:
        """Best concept per value row with its probability; rows below `min_probability` and
        rows without candidates give no row. Values more than twice as long as the longest
        phrase cannot be a misspelt phrase and are not signed at all."""
        longest = self.phrases.agg(F.max(F.length("norm"))).first()[0] or 0
        v = with_signature(values, text).where(F.length("norm") <= 2 * longest).cache()
        known, spelt = spellings(self.phrases), spellings(v)
        scored = self.model.transform(pair_features(candidates(spelt, known), spelt, known))
        # Ties go to the first spelling, and among concepts spelt alike to the first class.
        best = Window.partitionBy("v_norm").orderBy(F.col("p").desc(), "p_norm")
        top = (
            scored.select("v_norm", "p_norm", vector_to_array("probability")[1].alias("p"))
            .where(F.col("p") >= min_probability)
            .withColumn("r", F.row_number().over(best))
            .where(F.col("r") == 1)
        )
        concept = self.phrases.groupBy(F.col("norm").alias("p_norm")).agg(
            F.min(F.struct("class_uri", "ontology_uri", "phrase")).alias("concept"))
        found = top.join(concept, "p_norm").select(
            F.col("v_norm").alias("norm"), "concept.*", F.col("p").alias("probability"))
        return v.select(*keys, "norm").join(found, "norm").select(
            *keys, "class_uri", "ontology_uri", "phrase", "probability"
        )


def phrase_table(vocab_phrases: DataFrame) -> DataFrame:
    p = vocab_phrases.select("class_uri", "ontology_uri", "phrase").distinct()
    return with_signature(p, "phrase").cache()


def train(vocab_phrases: DataFrame, holdout: Column | None = None, seed: int = 7) -> Matcher:
    """Fits the matcher on misspellings of the vocabulary; concepts where `holdout` is true are
    left out of training."""
    phrases = phrase_table(vocab_phrases)
    train_phrases = phrases if holdout is None else phrases.where(~holdout)
    variants = with_signature(misspellings(train_phrases), "text")
    spelt, known = spellings(variants), spellings(phrases)
    # A pair is right if any concept has both spellings, so concepts that share a label don't disagree.
    right = variants.select("class_uri", F.col("norm").alias("v_norm")).join(
        phrases.select("class_uri", F.col("norm").alias("p_norm")), "class_uri"
    ).select("v_norm", "p_norm", F.lit(1.0).alias("label")).distinct()
    labelled = pair_features(candidates(spelt, known), spelt, known).join(
        right, ["v_norm", "p_norm"], "left").fillna(0.0, ["label"])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ])
    return Matcher(pipeline.fit(labelled), phrases)
