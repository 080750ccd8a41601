"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from layerlake.operators.joins import null_safe_join, split_by_keys
from layerlake.plans.gates import validate_days
from layerlake.queries import cleaning, extraction, history, marts, quality, storage
from layerlake.session import settings
from tests.support import day, get_executed_plan, create_df, listing, values


@pytest.fixture
def plan_of(spark, data_dir):
    def get_plan(query) -> str:
        untruncated_plan_conf = {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
        with settings(spark, untruncated_plan_conf):
            return get_executed_plan(query(spark, str(data_dir / "sf0.001")))

    return get_plan


def columns_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (quality.key_gate, {"snapshot_date", "id"}),
        (
            storage.gold_sql_view,
            {"snapshot_date", "id", "brewery_type", "country", "region"},
        ),
        (history.type_transitions, {"snapshot_date", "id", "brewery_type"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, columns):
    assert columns_read(plan_of(query)) == columns


def test_timing_reports_do_not_read_response_bodies(plan_of):
    assert "body" not in columns_read(plan_of(extraction.fetch_time_report))


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(address_2)]" in plan_of(cleaning.filter_not_null)


@pytest.mark.parametrize(
    "query",
    [quality.null_profile, quality.column_agreement, quality.approx_column_cardinality],
)
def test_profiles_use_one_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        extraction.page_audit,
        extraction.json_page_flatten,
        extraction.json_infer_schema,
        extraction.page_overlap,
    ],
)
def test_response_bodies_are_parsed_once_in_the_jvm(plan_of, query):
    plan = plan_of(query)
    assert plan.count("from_json") == 1 and "Python" not in plan


def first_branch(plan: str) -> str:
    """Return the plan text from the root to the first file scan."""
    return plan.partition("FileScan")[0]


def test_pages_logged_once_are_parsed_without_shuffle(plan_of):
    branch = first_branch(plan_of(extraction.json_page_flatten))
    assert "from_json" in branch and "LeftAnti" in branch and "Exchange" not in branch


def test_unique_ids_bypass_deduplication(spark, lake):
    lake.bronze.write(create_df(spark, [listing("a"), listing("b"), listing("b")]))
    df = validate_days(lake.bronze, [day(1)], allow_copies=True).rows
    assert values(df, "id") == ["a", "b"]
    assert "LeftAnti" in first_branch(
        get_executed_plan(df)
    ) and "Exchange" not in first_branch(get_executed_plan(df))


def test_saturated_key_filter_preserves_all_rows(spark):
    candidates_df, unmatched_df = split_by_keys(
        spark.range(100), spark.range(3), hash_bits=3
    )
    assert {0, 1, 2} < set(values(candidates_df, "id")) and values(
        candidates_df.union(unmatched_df), "id"
    ) == list(range(100))


def test_top_cities_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(marts.top_cities))


def test_skew_join_splits_hot_key_when_joining_rows_to_their_aggregate(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    df = spark.range(150_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5000)
    )
    with settings(spark, skew_join_conf):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        )
