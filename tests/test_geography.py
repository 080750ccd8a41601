"""Compare the radius search, which subdivides dense grid cells, with brute-force all-pairs SQL."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from layerlake.operators.proximity import RadiusSearch
from layerlake.reports.geography import districts, neighbours
from layerlake.schemas import SILVER_SCHEMA
from layerlake.session import settings
from layerlake.sources.tables import read_table
from tests.awkward import write_tables
from tests.support import assert_matches_sql, create_df, listing, values

CENTRES = [(10.0, 45.0), (180.0, -17.0), (0.0, 0.0), (40.0, 89.995)]


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write clusters of varying density, including at the antimeridian and a pole, with duplicate coordinates and ids."""
    rng, rows = random.Random(5), []
    for i in range(1500):
        (longitude, latitude), spread = rng.choice(CENTRES), rng.choice(
            [0.001, 0.01, 0.05]
        )
        coordinates = {
            "longitude": (round(longitude + rng.uniform(-spread, spread), 4) + 180)
            % 360
            - 180,
            "latitude": round(latitude + rng.uniform(-spread, spread), 4),
        }
        brewery_id = rng.choices([f"b{i}", f"twice{i % 40}", "everywhere"], [16, 2, 2])[
            0
        ]
        rows.append(listing(brewery_id, on=1 + i % 2, **coordinates))
    rows += [row | {"id": f"{row['id']} too"} for row in rows[:40]] + rows[:10]
    return write_tables(tmp_path_factory.mktemp("crowds"), {"silver_breweries": rows})


@pytest.mark.parametrize(
    "tuning",
    [{}, {"crowd": 12, "small_pair": 30, "slice_pairs": 40}],
    ids=["direct", "split"],
)
@pytest.mark.parametrize(
    ("name", "report"),
    [("nearby_breweries", neighbours), ("brewery_districts", districts)],
)
def test_dense_clusters_match_brute_force_sql(
    spark, crowded_tables, name, report, tuning
):
    silver_df = read_table(spark, str(crowded_tables), "silver_breweries")
    assert_matches_sql(report(silver_df, **tuning), name, crowded_tables)


def test_handles_many_ids_at_same_coordinates(spark):
    size = 40_000
    df = create_df(
        spark,
        [listing(f"b{i}", longitude=10.0, latitude=45.0) for i in range(size)],
        SILVER_SCHEMA,
    )
    assert values(neighbours(df).groupBy("neighbour_count", "nearest_m").count()) == [
        (size - 1, 0.0, size)
    ]
    assert values(districts(df).groupBy("district_id", "district_size").count()) == [
        ("b0", size, size)
    ]


def test_dense_cell_next_to_sparse_cell_is_distributed_across_tasks(spark):
    def create_points_df(count: int, x: float):
        coordinates = {"x": x + col("id") / count, "y": lit(2000.0), "z": lit(2000.0)}
        return (
            spark.range(count)
            .withColumns(coordinates | {"owner": lit(None).cast("long")})
            .drop("id")
        )

    targets_df = create_points_df(100, 4001).withColumns(
        {"label": lit(0), "weight": lit(1)}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = RadiusSearch([], 1000.0, slice_pairs=10_000).targets_in_range(
            create_points_df(10_000, 3998), targets_df
        )
        rows_per_task = values(pairs_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 1_000_000 and max(rows_per_task) < 300_000


def test_rejects_radius_too_small_for_grid():
    with pytest.raises(ValueError, match="too small"):
        RadiusSearch([], radius=1.0)
