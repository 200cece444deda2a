"""Tests that the batch helpers match pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpus
from tillbook.llm.arrays import group_hashes, slices_by_weight
from tillbook.llm.groups import with_group_aggregates
from tillbook.llm.words import TokenHashes, tokenize_normalized, tokenize_on_whitespace
from tillbook.session import temporary_settings

TEXTS = st.lists(st.text("abAB éÉ中.,\n\t\x00\xa0“—。", max_size=60), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def assert_same_words(actual: TokenHashes, expected: list[list[str]]) -> None:
    assert np.diff(actual.bounds).tolist() == [len(words) for words in expected]
    tokens = [word for words in expected for word in words]
    assert (
        len(set(zip(tokens, actual.hashes.tolist())))
        == len(set(tokens))
        == len(set(actual.hashes.tolist()))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_tokenize_normalized_ignores_case_and_punctuation(texts):
    batch = pa.array(["not part of the slice", *texts], pa.string())[1:]
    assert_same_words(
        tokenize_normalized(batch), [corpus.tokenize_words(text) for text in texts]
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_tokenize_on_whitespace_splits_on_ascii_whitespace_only(texts):
    assert_same_words(
        tokenize_on_whitespace(pa.array(texts, pa.string())),
        [re.findall(r"[^ \t-\r]+", text) for text in texts],
    )


def test_long_token_hashes_depend_on_every_byte():
    words = (
        ["a" * 40]
        + ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
        + ["a" * 41, "a" * 2_000_000]
    )
    assert_same_words(tokenize_on_whitespace(pa.array([" ".join(words)])), [words])


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 30), max_size=40), st.integers(1, 50))
def test_slices_by_weight_covers_input_and_respects_limit(weights, limit):
    batches = [
        weights[batch_slice]
        for batch_slice in slices_by_weight(np.array(weights, int), limit)
    ]
    assert [weight for batch in batches for weight in batch] == weights
    assert all(batch and sum(batch[:-1]) <= limit for batch in batches)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.sampled_from([0, 1, 2, 3, 2**63, 2**63 + 1, 2**64 - 1]), max_size=30)
)
def test_group_hashes_distinguishes_values_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    order, starts = group_hashes(hashes)
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert hashes[order[starts]].tolist() == sorted(set(values))


def test_group_aggregates_spread_hot_key_across_partitions_without_aqe(spark):
    base_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, {**base_conf, "spark.sql.shuffle.partitions": "32"}):
        df = spark.range(30_000).withColumn(
            "key", F.when(F.col("id") % 2 == 1, 1).otherwise(F.col("id"))
        )
        aggregated_df = with_group_aggregates(
            df, ["key"], {"first": (F.min, "id")}, ["id"]
        )
        actual = aggregated_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (actual["first"] == actual["key"]).all()
    assert (actual["group_size"] == np.where(actual["key"] == 1, 15_000, 1)).all()
    assert len(actual) == 30_000 and actual["task"].value_counts().max() < 4_000
