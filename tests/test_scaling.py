"""Scalable replacements for joins, windows and pairwise searches return the same results and mitigate key skew."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugehouse.operators import nearest
from gaugehouse.operators.lookup import BROADCAST_LIMIT_SETTING, lookup_join
from gaugehouse.operators.nearest import partition_into_cells, find_nearest_neighbours
from gaugehouse.operators.ordered import with_row_number, with_running_aggregates
from gaugehouse.operators.reports import (
    get_location_history,
    build_location_report,
    get_recent_summaries,
)
from gaugehouse.operators.star import mark_superseded
from gaugehouse.operators.trends import rank_hottest_locations
from gaugehouse.plans.summary import read_summary
from gaugehouse.queries.dataset import Dataset
from gaugehouse.schemas import LOCATIONS
from gaugehouse.session import overridden, get_checkpoint_dir, create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples, table

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return spark.range(ROW_COUNT, numPartitions=10).select("id", key.alias("key"))


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_matches_left_join_and_distributes_hot_key(
    spark, skewed, nulls_match
):
    lookup = create_small_dataframe(
        spark, [(0, "hot"), (5, "rare"), (None, "none")], "key int, name string"
    )
    join_condition = (
        skewed.key.eqNullSafe(lookup.key) if nulls_match else skewed.key == lookup.key
    )
    joined = lookup_join(skewed, lookup, ["key"], nulls_match)
    assert_same_rows(
        joined,
        skewed.join(lookup, join_condition, "left").select("id", skewed.key, "name"),
    )
    hot_rows_by_partition = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("name") == "hot"))
        .collect()
    )
    assert max(count for _, count in hot_rows_by_partition) < ROW_COUNT / 2


def test_lookup_join_broadcasts_only_within_size_limit(spark, skewed):
    def get_join_plan(name_length):
        lookup = spark.range(10).select(
            F.col("id").alias("key"), F.repeat(F.lit("x"), name_length).alias("name")
        )
        return get_physical_plan(lookup_join(skewed, lookup, ["key"]))

    with overridden(
        spark,
        {BROADCAST_LIMIT_SETTING: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "BroadcastHashJoin" not in get_join_plan(5000)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_follow_global_order_across_partitions(skewed):
    numbered = with_row_number(skewed, ["key", "id"], "number", start=2**40)
    assert to_sorted_tuples(numbered.select("key", "id", "number")) == [
        (*row, number)
        for number, row in enumerate(
            to_sorted_tuples(skewed.select("key", "id")), start=2**40
        )
    ]
    assert get_max_partition_size(numbered) < ROW_COUNT / 3


@pytest.mark.parametrize("partition_by", [["key"], []])
@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_match_window_functions(skewed, partition_by):
    value = F.when(F.col("id") % 1500 > 1400, F.hash("id"))
    running_window = Window.partitionBy(*partition_by).orderBy("id")
    assert_same_rows(
        with_running_aggregates(
            skewed,
            partition_by,
            ["id"],
            sums={"sum": value},
            maxima={"max": value},
            minima={"min": value},
        ),
        skewed.select(
            "*",
            *(
                aggregate(value).over(running_window)
                for aggregate in (F.sum, F.max, F.min)
            ),
        ),
    )


@pytest.mark.parametrize(
    ("size", "largest_cell"), [(1, 1000), (4, 1), (600, 1000), (600, 20)]
)
def test_nearest_neighbours_match_brute_force_search(
    spark, size, largest_cell, monkeypatch
):
    monkeypatch.setattr(nearest, "_HALVINGS_PER_PASS", 3)
    monkeypatch.setattr(nearest, "_VISITORS_PER_GROUP", 100)
    # Integer coordinates produce distance ties, and a third of the points are duplicates of the first.
    vectors = np.random.default_rng(0).integers(0, 9, (size, 4)).astype(float)
    vectors[::3] = vectors[0]
    points = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), "key bigint, vector array<double>"
    )
    expected = []
    for key, vector in enumerate(vectors):
        neighbours = sorted(
            (np.linalg.norm(vector - vectors[other_key]), other_key)
            for other_key in range(size)
            if other_key != key
        )
        expected += [
            (key, rank, other_key, distance)
            for rank, (distance, other_key) in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(find_nearest_neighbours(points, 5, largest_cell), expected)


def test_oversized_cells_are_split_until_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_HALVINGS_PER_PASS", 4)
    # Skew the distribution so most points cluster near the origin.
    vector = F.array(
        *((F.hash("id", F.lit(axis)) / 2**31) ** 9 for axis in range(3))
    ).alias("vector")
    points = spark.range(ROW_COUNT).select(
        F.col("id").alias("key"), vector, F.lit(1).alias("copy")
    )
    partitioned, passes = partition_into_cells(points, largest_cell=50)
    sizes = [size for _, size in partitioned.groupBy("cell").count().collect()]
    assert len(passes) > 1 and sum(sizes) == ROW_COUNT and max(sizes) <= 50


@pytest.mark.usefixtures("as_if_large")
def test_single_day_of_skewed_location_is_joined_across_partitions(spark):
    # One location has a third of the facts, but none of its 2,000 days is a hot key on its own.
    location = (
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") + 1).alias("location_key")
    )
    existing_facts = spark.range(60_000, numPartitions=10).select(
        location, (F.col("id") % 2000).alias("date_key")
    )
    changes = create_small_dataframe(
        spark, [(1, 7, 1)], "location_key bigint, date_key bigint, superseded_by bigint"
    )
    partition_counts = (
        mark_superseded(existing_facts, changes)
        .groupBy(F.spark_partition_id())
        .agg(F.count("superseded_by"))
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 10
        and sum(count > 0 for _, count in partition_counts) > 1
    )


def test_summary_shuffles_once_and_prunes_unused_columns(small_star):
    plan = get_physical_plan(small_star.summary())
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("Exchange hashpartitioning"),
    ) == (2, 1)
    assert "partial_sum" in plan
    assert not re.search("received_at|load_id|Python", plan)


def test_reports_push_down_filters_and_limits(small_star):
    summary = read_summary(small_star.summarised_warehouse())
    assert "EqualTo(location_key,2)" in get_physical_plan(
        get_location_history(summary, 2)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(get_recent_summaries(summary))
    ranking_plan = get_physical_plan(
        rank_hottest_locations(small_star.days(), small_star.table(LOCATIONS))
    )
    assert re.search("WindowGroupLimit .* Partial", ranking_plan)


def test_summary_files_are_sorted_and_location_report_avoids_rescans(spark, data_root):
    summary = read_summary(
        Dataset(spark, str(data_root / "sf0.001")).summarised_warehouse()
    )
    for file in summary.inputFiles():
        keys = spark.read.parquet(file).select("location_key", "date_key").collect()
        assert keys == to_sorted_tuples(keys)
    report = build_location_report(summary)
    assert not any(
        "FileScan" in get_physical_plan(section)
        for section in (report.headline, report.trend, report.history)
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
