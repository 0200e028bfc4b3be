"""Tests that the code paths for large or skewed inputs match the straightforward implementations."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from quartermill.llm import components, skew
from tests.support.comparison import collect_sorted_tuples
from tests.support.made_up import make_dataframe


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_above_broadcast_limit_spreads_hot_key_across_partitions(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(36_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = session.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew.lookup(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    hot_key_partitions = {
        partition_id
        for key, partition_id in joined_df.selectExpr(
            "key", "spark_partition_id()"
        ).collect()
        if key == 0
    }
    assert len(hot_key_partitions) > 3 or how == "left_anti"


def test_running_totals_over_nested_buckets(spark):
    bucket_exprs = ("id % 2 AS side", "id DIV 100 AS wide", "id DIV 10 AS fine")
    df = spark.range(300).selectExpr(*bucket_exprs, "id", "id AS amount")
    totals_by_id = dict(
        skew.exclusive_running_totals(df, "side", ["wide", "fine", "id"])
        .select("id", "before")
        .collect()
    )
    for side in (0, 1):
        row_ids = range(side, 300, 2)
        assert [totals_by_id[row_id] for row_id in row_ids] == [
            0,
            *accumulate(row_ids),
        ][:-1]


@pytest.mark.parametrize("size", [0, 7, 50_000])
def test_sample_by_hash_matches_full_sort(spark, size):
    df = spark.range(size).selectExpr("if(id % 3 = 0, 0, id) AS id")
    hash_col = F.xxhash64("id")
    assert (
        skew.sample_by_hash(df, hash_col, 20).collect()
        == df.distinct().orderBy(hash_col).limit(20).collect()
    )


def test_contracts_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_LINKS_IN_TASK", 100)
    chain = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (9000, 9000),
        (7001, 7000),
        (7000, 7001),
    ]
    expected = (
        dict.fromkeys(chain, -100)
        | dict.fromkeys([5000, *range(1000, 1400)], 1000)
        | {7000: 7000, 7001: 7000}
    )
    components_df = components.connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges)
    )
    assert collect_sorted_tuples(components_df) == sorted(expected.items())
