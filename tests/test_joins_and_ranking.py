"""Tests for the join and ranking helpers that mitigate data skew from hot keys."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from quirework.operators import joins
from quirework.operators.joins import HotKeys, LookupTable, skew_aware_join
from quirework.operators.ranking import with_running_totals, top_n, top_n_per_group
from tests.archives import make_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.plans import get_query_plan

ROWS = [("hot" if n < 300 else f"cold{n % 9}", n) for n in range(330)] + [(None, 330)]


def largest_partition_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("uses", ["count", None])
def test_lookup_too_large_to_broadcast_salts_hot_key(spark, how, uses):
    df = make_df(spark, "key string, n int", ROWS)
    key_counts = df.filter("key <> 'cold1'").groupBy("key").count()
    lookup = LookupTable(key_counts, ["key"], uses)
    assert not lookup.fits_broadcast
    assert_rows(
        lookup.attach(df, how), collect_sorted_rows(df.join(key_counts, "key", how))
    )
    assert largest_partition_share(lookup.attach(df, how)) < 0.4


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_broadcasts_most_frequent_keys(spark, configure, how):
    configure(
        {"spark.quirework.broadcastBytes": "4000", "spark.quirework.rowsPerKey": "1000"}
    )
    df = make_df(
        spark, "key string, n int", ROWS + [(f"rare{n}", n) for n in range(900)]
    )
    key_counts = df.filter("key <> 'cold1'").groupBy("key").count()
    lookup = LookupTable(key_counts.coalesce(1), ["key"], "count")
    joined = lookup.attach_to_stored(df, how)
    assert not lookup.fits_broadcast
    assert "BroadcastHashJoin" in get_query_plan(
        joined
    ) and "SortMergeJoin" in get_query_plan(joined)
    assert_rows(joined, collect_sorted_rows(df.join(key_counts, "key", how)))


def test_all_hot_keys_are_salted_when_they_exceed_slot_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_SLOTS", 4)
    df = spark.range(3_000).withColumn("key", col("id") % 30)
    hot_keys = HotKeys.of(df, ["key"], limit=10)
    bucket_counts = hot_keys.split(df).groupBy("key", *hot_keys.salts).count()
    assert bucket_counts.agg(F.max("count")).first()[0] < 30
    assert hot_keys.join(df, spark.range(30).toDF("key")).count() == 3_000


def test_lookup_size_is_measured_in_uncompressed_bytes(spark, configure):
    configure({"spark.quirework.broadcastBytes": "100000"})
    keys = spark.range(100)
    assert LookupTable(keys.withColumn("value", lit("short")), ["id"]).fits_broadcast
    assert not LookupTable(
        keys.withColumn("value", lit("long" * 500)), ["id"]
    ).fits_broadcast


@pytest.mark.usefixtures("tight_limits")
def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    left = make_df(spark, "key string, a int", ROWS[250:])
    right = make_df(spark, "key string, b int", ROWS[270:])
    joined = skew_aware_join(left, right, ["key"])
    assert_rows(joined, collect_sorted_rows(left.join(right, "key")))
    assert largest_partition_share(joined) < 0.4


@pytest.mark.usefixtures("tight_limits")
def test_running_totals_accumulate_across_partitions(spark):
    df = make_df(spark, "key string, n int", ROWS[:-1])
    expected = []
    for key in {key for key, _ in ROWS[:-1]}:
        values = [n for row_key, n in reversed(ROWS) if row_key == key]
        totals = zip(values, accumulate(values))
        expected += [
            (key, n, rank, total) for rank, (n, total) in enumerate(totals, start=1)
        ]
    result = with_running_totals(df, [desc("n")], ["key"], place=lit(1), total=col("n"))
    assert_rows(result, expected)
    assert largest_partition_share(result.filter("place > 0")) < 0.6


def test_top_n_returns_no_extra_rows_on_ties(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("b", 1), ("c", 1), ("d", 2)])
    assert_rows(top_n(df, 2, [desc("n"), "key"]), [("d", 2, 1), ("a", 1, 2)])
    assert_rows(
        top_n_per_group(df, ["n"], 2, ["key"]), [("a", 1, 1), ("b", 1, 2), ("d", 2, 1)]
    )
