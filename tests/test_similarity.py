from pyspark.sql import functions as F

from fixtures import concepts
from ontograde.operators.similarity import misspellings, phrase_table, train
from ontograde.operators.vocabulary import vocabulary_phrases


def test_held_out_concepts_are_recovered(spark):
    phrases = vocabulary_phrases(concepts(spark))
    held = F.col("class_uri").isin("urn:onto:hardware/widget", "urn:onto:trade/furniture",
                                   "urn:onto:trade/machinery", "urn:onto:size/medium")
    matcher = train(phrases, holdout=held)
    table = phrase_table(phrases)
    tests = misspellings(table.where(held)).withColumnRenamed("class_uri", "true_class")
    got = matcher.match(tests, "text", ["true_class", "text"], min_probability=0.0).collect()
    assert len(got) >= 0.8 * tests.count()
    right = sum(r.class_uri == r.true_class for r in got)
    assert right >= 0.8 * tests.count()


def test_unrelated_text_is_not_matched(spark):
    phrases = vocabulary_phrases(concepts(spark))
    matcher = train(phrases)
    # Made-up texts unlike any phrase.
    odd = spark.createDataFrame([("qqqq",), ("zz top",), ("",), ("   ",)], "text string")
    assert matcher.match(odd, "text", ["text"]).count() == 0


def test_concepts_that_share_a_label_are_matched_alike(spark):
    phrases = vocabulary_phrases(concepts(spark))
    twins = phrases.withColumn("class_uri", F.concat("class_uri", F.lit("-twin")))
    matcher = train(phrases.unionByName(twins))
    label = phrases.where(F.length("phrase") >= 6).agg(F.min("phrase")).first()[0]
    misspelt = label[:3] + label[4:]
    values = spark.createDataFrame([(1, misspelt), (2, misspelt), (None, f" {label.upper()} ")], "row long, text string")
    got = matcher.match(values, "text", ["row"]).collect()
    assert sorted((r.row or 0) for r in got) == [0, 1, 2]
    assert {r.phrase for r in got} == {label} and len({r.class_uri for r in got}) == 1
    assert not got[0].class_uri.endswith("-twin")
