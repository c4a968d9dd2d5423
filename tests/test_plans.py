"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from demarca.operators import balance
from demarca.operators.geometry import search
from demarca.operators.geometry.validity import with_verdict
from demarca.plans.archives.inventory import release_inventory
from demarca.plans.drive.folders import release_folder_lookup
from demarca.plans.sheets.checks import metadata_report
from demarca.plans.sheets.hints import license_suggestions, missing_boundary_files
from demarca.sources.tables import Tables
from demarca.workspace import scratch_table
from tests.support import executed_plan, collect_sorted_tuples


@pytest.fixture
def tiny_thresholds(spark):
    """Disable auto-broadcast and lower AQE thresholds so small inputs are planned as large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.usefixtures("tiny_thresholds")
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 5 > 0, 0, id) AS key", "md5(string(id))"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in executed_plan(skewed_df.join(counts_df, "key", "left"))
    assert "skew=true" in executed_plan(
        balance.skew_join(skewed_df, counts_df, "key", "left")
    )


def test_fan_out_join_spreads_many_to_many_hot_key_across_partitions(spark):
    left_df = spark.range(300, numPartitions=1).selectExpr(
        "IF(id < 200, 0, id) AS key", "id AS a"
    )
    right_df = spark.range(400, numPartitions=1).selectExpr(
        "IF(id < 250, 0, id) AS key", "id AS b"
    )
    joined_df = balance.fan_out_join(left_df, right_df, ["key"], rows_per_block=10)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    partition_sizes = collect_sorted_tuples(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (200 * 250 / 4,)


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10**3, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", limit)
    joined_df = balance.broadcast_join_if_small(
        spark.range(1000), spark.range(100), "id"
    )
    assert join in executed_plan(joined_df)
    assert joined_df.count() == 100


@pytest.mark.parametrize(
    "job", [release_folder_lookup, license_suggestions, missing_boundary_files]
)
def test_searches_are_equi_joins(spark, awkward_dir, job):
    assert not re.search("Cartesian|NestedLoop", executed_plan(job(spark, awkward_dir)))


@pytest.mark.parametrize("job", [release_inventory, metadata_report])
def test_content_column_is_pruned_when_no_archive_is_opened(spark, awkward_dir, job):
    assert "content#" not in executed_plan(job(spark, awkward_dir))


def test_release_filter_is_pushed_down_to_scan(spark, awkward_dir):
    files_df = Tables(spark, awkward_dir, ["r1", "r2"])["release_files"]
    assert "PushedFilters: [In(release_id, [r1,r2])]" in executed_plan(files_df)


def test_typical_features_are_validated_in_one_scan_without_shuffle(
    spark, awkward_dir, monkeypatch
):
    plans = []

    def record_plan(df):
        plans.append(executed_plan(df))
        return scratch_table(df)

    monkeypatch.setattr(search, "scratch_table", record_plan)
    features_df = Tables(spark, awkward_dir)["boundary_features"]
    validated_df = with_verdict(features_df)
    (plan,) = plans
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert not set(features_df.inputFiles()) & set(validated_df.inputFiles())


def test_bloom_filter_keeps_all_matches_and_few_false_positives_without_shuffle(spark):
    large_df = spark.range(50_000).selectExpr("id", "spark_partition_id() AS home")
    filtered_df = balance.apply_bloom_filter(large_df, spark.range(0, 50_000, 10), "id")
    rows = filtered_df.selectExpr(
        "id", "home = spark_partition_id() AS stayed"
    ).collect()
    assert {row.id for row in rows} >= set(range(0, 50_000, 10))
    assert len(rows) < 5_050 and all(row.stayed for row in rows)
