"""Test analytical queries on a small synthetic dataset, with expected results computed by hand rather than by SQL."""

import pytest

from layerlake.queries import history, marts, quality
from tests.awkward import write_tables
from tests.support import day, listing, values


def make_raw_row(
    brewery_id: str | None, day_num: int, brewery_type: str, region: str, **fields
) -> dict:
    return listing(
        brewery_id,
        day_num,
        brewery_type=brewery_type,
        state=region,
        country="Lo",
        **fields
    )


def make_cleaned_row(
    brewery_id: str | None,
    brewery_type: str,
    region: str,
    city: str,
    longitude: float | None = None,
) -> dict:
    return listing(
        brewery_id,
        brewery_type=brewery_type,
        country="Lo",
        region=region,
        city=city,
        longitude=longitude,
        latitude=1.0,
    )


# Day 2: b changes region, c is missing and d is added.
# Day 4: a changes type, c reappears, d is removed and one row has a null id.
RAW_ROWS = [
    *[
        make_raw_row("a", 1, "micro", "N"),
        make_raw_row("b", 1, "micro", "N"),
        make_raw_row("c", 1, "bar", "S"),
    ],
    *[
        make_raw_row("a", 2, "micro", "N"),
        make_raw_row("a", 2, "micro", "N"),
        make_raw_row("b", 2, "micro", "S"),
        make_raw_row("d", 2, "micro", "N"),
    ],
    *[
        make_raw_row("a", 4, "bar", "N"),
        make_raw_row("b", 4, "micro", "S"),
        make_raw_row("c", 4, "bar", "S"),
        make_raw_row(None, 4, "bar", "S"),
    ],
]

# Brewery a has an exact duplicate, b appears in two regions and d has an empty region.
CLEANED_ROWS = [
    *[make_cleaned_row("a", "micro", "N", "Ayr", 10.0)] * 2,
    *[
        make_cleaned_row("b", "micro", "N", "Bo", 10.5),
        make_cleaned_row("b", "bar", "S", "Cay"),
    ],
    *[
        make_cleaned_row("c", "bar", "N", "Bo"),
        make_cleaned_row("d", "micro", "", ""),
        make_cleaned_row(None, "bar", "N", "Ayr", 99.0),
    ],
]
NORTH_REGION = {
    "country": "Lo",
    "region": "N",
    "min_longitude": 0,
    "max_longitude": 10,
    "min_latitude": 0,
    "max_latitude": 9,
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {
        "bronze_breweries": RAW_ROWS,
        "silver_breweries": CLEANED_ROWS,
        "known_regions": [NORTH_REGION],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)
    return lambda query: query(spark, str(data_dir))


def test_snapshot_diff(run):
    assert values(
        run(history.snapshot_diff), "snapshot_date", "previous_date", "id", "change"
    ) == [
        *[
            (day(2), day(1), *change)
            for change in [("b", "changed"), ("c", "removed"), ("d", "added")]
        ],
        *[
            (day(4), day(2), *change)
            for change in [("a", "changed"), ("c", "added"), ("d", "removed")]
        ],
    ]


def test_gold_change_breakdown(run):
    metric_columns = (
        "previous_count",
        "added",
        "moved_in",
        "moved_out",
        "removed",
        "brewery_count",
    )
    assert values(
        run(history.gold_change_breakdown),
        "snapshot_date",
        "brewery_type",
        "region",
        *metric_columns
    ) == [
        (day(2), "bar", "S", 1, 0, 0, 0, 1, 0),
        (day(2), "micro", "N", 2, 1, 0, 1, 0, 2),
        (day(2), "micro", "S", 0, 0, 1, 0, 0, 1),
        (day(4), "bar", "N", 0, 0, 1, 0, 0, 1),
        (day(4), "bar", "S", 0, 1, 0, 0, 0, 1),
        (day(4), "micro", "N", 2, 0, 0, 1, 1, 0),
        (day(4), "micro", "S", 1, 0, 0, 0, 0, 1),
    ]


def test_skipped_listings_and_type_transitions(run):
    gaps = values(
        run(history.skipped_listings),
        "id",
        "last_seen",
        "seen_again",
        "missed_snapshots",
    )
    assert gaps == [("c", day(1), day(4), 1)]
    transitions = values(
        run(history.type_transitions),
        "from_type",
        "to_type",
        "transitions",
        "first_date",
    )
    assert transitions == [("micro", "bar", 1, day(4))]


def test_last_good_gold(run):
    totals_df = (
        run(marts.last_good_gold)
        .groupBy("report_date", "snapshot_date", "age_days")
        .sum("brewery_count")
    )
    assert values(totals_df) == [
        (day(1), day(1), 0, 3),
        *[(day(2 + age), day(2), age, 3) for age in range(3)],
    ]


def test_gold_rollup(run):
    actual = values(
        run(marts.gold_rollup),
        "level",
        "region",
        "all_types",
        "brewery_type",
        "brewery_count",
    )
    expected_totals = [
        (None, False, "bar", 2),
        (None, False, "micro", 3),
        (None, True, None, 4),
    ]
    assert actual == [
        *[("country", *row) for row in expected_totals],
        *[("region", None, False, "micro", 1), ("region", None, True, None, 1)],
        *[
            ("region", "N", False, "bar", 1),
            ("region", "N", False, "micro", 2),
            ("region", "N", True, None, 3),
        ],
        *[("region", "S", False, "bar", 1), ("region", "S", True, None, 1)],
        *[("world", *row) for row in expected_totals],
    ]


def test_type_mix(run):
    assert values(
        run(marts.type_mix),
        "region",
        "type_rank",
        "brewery_type",
        "region_share",
        "country_share",
    ) == [
        (None, 1, "micro", 1.0, 3 / 5),
        ("N", 1, "micro", 2 / 3, 3 / 5),
        ("N", 2, "bar", 1 / 3, 2 / 5),
        ("S", 1, "bar", 1.0, 2 / 5),
    ]


def test_top_cities(run):
    actual = values(run(marts.top_cities), "region", "place", "city", "brewery_count")
    assert actual == [("N", 1, "Bo", 2), ("N", 2, "Ayr", 1), ("S", 1, "Cay", 1)]


def test_location_check(run):
    assert values(
        run(quality.location_check), "id", "region", "finding", "row_count"
    ) == [
        (None, "N", "outside_region", 1),
        ("b", "N", "outside_region", 1),
        ("b", "S", "unknown_location", 1),
        ("d", "", "no_location", 1),
    ]
