"""Shuffles start with enough partitions for the feed they move."""

import pytest
from pyspark.sql import functions as F

from ontograde.operators.vocabulary import DIGEST, _dealt
from ontograde.sources.partitions import INITIAL, PARTITION_BYTES, fit_shuffles, shuffle_partitions


@pytest.fixture()
def session(spark):
    yield spark
    spark.conf.unset(INITIAL)


def test_partitions_follow_the_size_and_are_never_lowered(session):
    few = shuffle_partitions(session)
    fit_shuffles(session, PARTITION_BYTES)
    assert shuffle_partitions(session) == few
    fit_shuffles(session, 40 * PARTITION_BYTES + 1)
    assert shuffle_partitions(session) == 41
    fit_shuffles(session, 2 * PARTITION_BYTES)
    assert shuffle_partitions(session) == 41


def test_hits_of_a_large_feed_are_dealt_over_as_many_partitions(session):
    fit_shuffles(session, 30 * PARTITION_BYTES)
    hits = session.range(100).select(*[F.col("id").alias(name) for name in DIGEST])
    assert _dealt(hits).rdd.getNumPartitions() == 30
