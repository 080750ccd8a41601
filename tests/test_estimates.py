"""Compare approximate aggregations with exact results on sample and edge-case tables."""

import math
from collections import defaultdict

import pytest

from layerlake.plans import sketches
from layerlake.queries import extraction, marts, quality
from layerlake.schemas import RAW_FIELDS
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import day, create_df, listing, run_sql, values


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir / "sf0.1"
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=4)
    )


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_daily_and_cumulative_distinct_breweries_within_tolerance(spark, folder):
    query = """SELECT snapshot_date, nullif(country, ''), list(id)
               FROM bronze_breweries WHERE id IS NOT NULL GROUP BY ALL"""
    seen_ids, expected = defaultdict(set), {}
    for snapshot_date, country, ids in zip(
        *run_sql(f"{query} ORDER BY 1", folder).to_pydict().values()
    ):
        seen_ids[country].update(ids)
        expected[snapshot_date, country] = [
            approx_count(len(set(ids))),
            approx_count(len(seen_ids[country])),
        ]
    actual = values(marts.approx_distinct_breweries(spark, str(folder)))
    assert {
        (snapshot_date, country): estimates
        for snapshot_date, country, *estimates in actual
    } == expected
    assert min(row[2] for row in actual) >= 1


def test_sketches_estimate_distinct_ids_for_date_range(spark, tmp_path):
    rows = [
        listing("", 1),
        listing("a", 1),
        listing("a", 2),
        listing("b", 2),
        listing("c", 3),
        listing(None, 2),
    ]
    layer = sketches.sketch_layer(spark, str(tmp_path))
    layer.write(sketches.build_daily_sketches(create_df(spark, rows)))
    assert values(sketches.estimate_distinct_ids(layer, [day(1), day(2)])) == [
        (None, 3)
    ]


def test_column_cardinality_within_tolerance(spark, folder):
    selects = [
        f"SELECT snapshot_date, '{name}', count({name}), count(DISTINCT {name})"
        for name in RAW_FIELDS
    ]
    exact = run_sql(
        " UNION ALL ".join(
            f"{select} FROM bronze_breweries GROUP BY 1" for select in selects
        ),
        folder,
    )
    expected = [
        (*fields, approx_count(distinct))
        for *fields, distinct in sorted(zip(*exact.to_pydict().values()))
    ]
    actual = values(quality.approx_column_cardinality(spark, str(folder)))
    assert actual == expected
    assert all(
        min(non_null, 1) <= distinct <= non_null for *_, non_null, distinct in actual
    )


def test_fetch_latency_percentiles_within_tolerance(spark, folder):
    select = """SELECT snapshot_date, status, list(elapsed_ms ORDER BY elapsed_ms)
                FROM (SELECT DISTINCT * FROM feed_pages)"""
    exact = run_sql(f"{select} WHERE elapsed_ms IS NOT NULL GROUP BY ALL", folder)
    latencies = {
        (snapshot_date, status): times
        for snapshot_date, status, times in zip(*exact.to_pydict().values())
    }
    actual = values(extraction.approx_fetch_percentiles(spark, str(folder)))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(times) for group, times in latencies.items()
    }
    for snapshot_date, status, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * n))
            max_rank = math.ceil((quantile + 0.01) * n)
            assert estimate in latencies[snapshot_date, status][min_rank - 1 : max_rank]
