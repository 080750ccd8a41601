from pathlib import Path

import pytest

from layerlake.operators.keys import KeyCheckError, build_key_report, require_valid_keys
from layerlake.plans.gold import count
from layerlake.plans.outcomes import DONE, FAILED
from layerlake.plans.refresh import publish
from layerlake.plans.silver import clean, clean_with_quarantine, quarantine_layer
from layerlake.schemas import SILVER_SCHEMA
from tests.support import day, create_df, listing, values

_MERGED_FIELDS = (
    "state_province",
    "state",
    "address_1",
    "street",
    "address_2",
    "address_3",
)
ADDRESSES = [
    listing(
        key, country="US", brewery_type="micro", **dict(zip(_MERGED_FIELDS, fields))
    )
    for key, *fields in [
        ("a", "Ohio", "OH", "1 Elm", "1 Elm St", "Unit 1", "Rear"),
        ("b", None, "Ohio", None, "2 Oak", "Unit 2", None),
        ("c", "Ohio", "Ohio", "3 Ash", "3 Ash", None, "Rear"),
        ("d", "Utah", "Utah", None, None, None, None),
        ("e", "", "Utah", "", "5 Fir", "", None),
    ]
]


def test_cleaning_merges_redundant_columns_and_keeps_every_brewery(spark, lake):
    publish(lake, lake.bronze.write(create_df(spark, ADDRESSES + ADDRESSES[:2])))
    assert values(lake.silver.read(), "id", "region", "address_1", "address_2") == [
        ("a", "Ohio", "1 Elm", "Unit 1 Rear"),
        ("b", "Ohio", "2 Oak", "Unit 2"),
        ("c", "Ohio", "3 Ash", "Rear"),
        ("d", "Utah", None, None),
        ("e", None, "", ""),
    ]
    assert values(lake.gold.read(), "region", "brewery_count") == [
        (None, 1),
        ("Ohio", 3),
        ("Utah", 1),
    ]


def test_legacy_cleaning_requires_address_2_and_pads_missing_address_3(spark, lake):
    publish(lake, lake.bronze.write(create_df(spark, ADDRESSES)), legacy=True)
    assert values(lake.silver.read(), "id", "address_2") == [
        ("a", "Unit 1 Rear"),
        ("b", "Unit 2 "),
        ("e", " "),
    ]
    assert values(lake.gold.read(), "region", "brewery_count") == [
        (None, 1),
        ("Ohio", 2),
    ]


@pytest.mark.parametrize(
    ("ids", "expected"),
    [
        (["a", "b"], (2, 2, 0, 0, "pass")),
        ([], (0, 0, 0, 0, "pass")),
        (["", "a", "A", "a "], (4, 4, 0, 0, "pass")),
        (["a", "a"], (2, 1, 0, 1, "non_unique")),
        (["a", None], (2, 2, 1, 0, "null_key")),
        (["a", None, None], (3, 2, 2, 1, "non_unique")),
    ],
)
def test_key_report_is_consistent_with_key_validation(spark, ids, expected):
    df = create_df(spark, map(listing, ids))
    assert values(build_key_report(df, ["id"])) == [expected]
    if expected[-1] == "pass":
        assert require_valid_keys(df, ["id"]) is df
    else:
        with pytest.raises(
            KeyCheckError, match=f"{expected[-1]}.*snapshot_date=2025-01-01"
        ):
            require_valid_keys(df, ["id"], ["snapshot_date"])


@pytest.mark.parametrize(("legacy", "day_with_copies"), [(False, DONE), (True, FAILED)])
def test_failed_partitions_are_reported_and_not_written(
    spark, lake, legacy, day_with_copies
):
    duplicates = [listing("a", 2)] * 2
    conflicts = [listing("a", 3), listing("a", 3, street="x")]
    rows = [listing("a", 1), *duplicates, *conflicts, listing(None, 4)]
    days = lake.bronze.write(create_df(spark, rows))
    outcomes = clean(lake.bronze, lake.silver, [*days, day(5)], legacy=legacy)
    assert [outcome.state for outcome in outcomes] == [
        DONE,
        day_with_copies,
        FAILED,
        FAILED,
        FAILED,
    ]
    assert [outcome.reason.split(":")[0] for outcome in outcomes[2:]] == [
        "non_unique",
        "null_key",
        "no finished input snapshot",
    ]
    assert lake.silver.days() == [
        outcome.day for outcome in outcomes if outcome.state == DONE
    ]
    assert sorted(map(str, Path(lake.silver.root).glob("*=*"))) == [
        lake.silver.day_path(d) for d in lake.silver.days()
    ]


def test_count_rejects_exact_duplicates_and_preserves_existing_counts(spark, lake):
    count(
        lake.silver,
        lake.gold,
        lake.silver.write(create_df(spark, [listing("a")], SILVER_SCHEMA)),
    )
    (outcome,) = count(
        lake.silver,
        lake.gold,
        lake.silver.write(create_df(spark, [listing("a")] * 2, SILVER_SCHEMA)),
    )
    assert outcome.state == FAILED
    assert values(lake.gold.read(), "brewery_count") == [1]


def test_rerun_overwrites_silver_and_quarantine_partitions(spark, lake, tmp_path):
    quarantine = quarantine_layer(spark, str(tmp_path / "quarantine"))
    equal_after_cleaning = [
        listing("b", address_1="1 Elm"),
        listing("b", street="1 Elm"),
    ]
    dirty_df = create_df(
        spark,
        [
            listing("a"),
            listing("a"),
            *equal_after_cleaning,
            listing(None),
            listing(None, 2),
        ],
    )
    clean_with_quarantine(
        lake.bronze, lake.silver, quarantine, lake.bronze.write(dirty_df)
    )
    assert values(lake.silver.read(), "id") == ["a"]
    assert values(quarantine.read([day(1)]), "id", "street", "reason") == [
        (None, None, "null_id"),
        ("b", None, "conflicting_id"),
        ("b", "1 Elm", "conflicting_id"),
    ]

    clean_with_quarantine(
        lake.bronze,
        lake.silver,
        quarantine,
        lake.bronze.write(create_df(spark, [listing("b")])),
    )
    assert values(lake.silver.read(), "id") == ["b"]
    assert values(quarantine.read(), "snapshot_date") == [day(2)]
