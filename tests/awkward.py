"""Small input tables of edge-case values. All data, including the malformed response bodies, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from layerlake import schemas
from layerlake.schemas import schema_of
from layerlake.sources.tables import DECLARED_SCHEMAS
from tests.support import day, make_response, write_parquet_file

_BOUNDS = ("min_longitude", "max_longitude", "min_latitude", "max_latitude")

SCHEMAS = DECLARED_SCHEMAS | {
    "known_types": schema_of(brewery_type=StringType()),
    "known_regions": schema_of(
        country=StringType(),
        region=StringType(),
        **dict.fromkeys(_BOUNDS, DoubleType()),
    ),
    "lineitem": schema_of(l_orderkey=LongType(), l_linenumber=IntegerType()),
}

_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "\uff5e",
    "\U0001f37a",
    *[f"b{number}" for number in range(33)],
]
_REGIONS = [None, "", "01", "1", "x/y=z: 50%", " Kör  x", "ko\u0308r x"]
_REGIONS += ["r" * 5000, "x._COPYING_", "__HIVE_DEFAULT_PARTITION__"]
_STREETS = [
    None,
    "",
    " ",
    "1 Elm",
    "1 ELM ",
    *[f"{number} Oak" for number in range(12)],
]
_CHOICES = {
    "name": [
        None,
        "",
        "  ",
        "\t",
        "Hop",
        "hops ",
        "Höps",
        "Shop\U0001f37a",
        'The "Hop"\nHouse',
        "x" * 3000,
    ],
    "brewery_type": [None, "", "micro", "micro", "Micro", "brewpub"],
    "address_1": _STREETS,
    "address_2": [None, None, "", "Unit 1"],
    "address_3": [None, None, "", "Rear"],
    "city": [None, "", "Ayr", "ayr ", "Ayr", "Bo", "\uff5e", "\U0001f37a"],
    "state_province": _REGIONS,
    "region": _REGIONS,
    "postal_code": [None, " ", "007", "007", "007 "],
    "country": [None, "", "Lo", "Lo", "Lo", "lo", "霧" * 300],
    "phone": [
        None,
        "n/a",
        "000-000-0000",
        "123456",
        *[f"(555) 01{number:02}" for number in range(90)],
    ],
    "website_url": [
        None,
        "",
        " HTTP://WWW.A.example/x",
        "https://a.example:8",
        "www.www.b.example?q",
        "http://host",
    ],
    "state": _REGIONS,
    "street": _STREETS,
}
_POSITIONS = [
    *[
        (None, None),
        (None, 95.0),
        (10.0, None),
        (0.0, 0.0),
        (math.nan, 1.0),
        (181.0, 1.0),
        (0.0, 0.004),
    ],
    *[
        (180.0, -17.0),
        (-180.0, -17.0),
        (179.998, -17.0),
        (-179.997, -17.001),
        (30.0, 90.0),
        (-150.0, 89.997),
    ],
    *[(10.0 + 0.003 * step, 45.0) for step in range(6)],
    *[(-0.1, -0.1), (12.0, 46.0), (45.5, 11.0)],
]
_BAD_BODIES = [
    None,
    "",
    "[",
    '[{"id":"a"}',
    "{}",
    '{"id":"a"}',
    "[1]",
    '[{"id":"a"},null]',
    "[] x",
    "<html>",
    "null",
]
_EXTRA_FIELDS = {
    "taps": [1, 20, "20", None],
    "rating": [4, 4.25],
    "Name": ["Hop"],
    "open": [True, False],
    "tags": [[], ["a b", 1.5]],
    "hours": [{"to": 23, "from": "9"}],
    "closed_on": [None],
    "postal_code": [7],
    "longitude": ["1.5", "-1e1", "n/a", "12,5", "", "NaN", "01", "+1", 3, True],
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return output_dir


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records_by_id = {brewery_id: _record(rng, brewery_id) for brewery_id in _IDS}

    def make_snapshot(day_num: int, *faults: str) -> list[dict]:
        for record in rng.sample(list(records_by_id.values()), 12):
            column = rng.choice(list(_CHOICES))
            record[column] = rng.choice(_CHOICES[column])
        rows = [dict(records_by_id[brewery_id]) for brewery_id in rng.sample(_IDS, 32)]
        if "copies" in faults:
            rows += rows[:3] + rows[:1] * 20
        if "conflicts" in faults:
            rows += [_record(rng, row["id"]) for row in rows[:4]] + [
                rows[5] | {"street": "Other"}
            ]
        rows += [_record(rng, None) for fault in faults if fault == "null"]
        return [
            row | {"snapshot_date": day(day_num)}
            for row in rows
            if "no ids" not in faults or row["id"] is None
        ]

    def make_reload(day_num: int, hour: int, *faults: str) -> list[dict]:
        return [
            row | {"loaded_at": datetime(2025, 2, 1, hour)}
            for row in make_snapshot(day_num, *faults)
        ]

    return {
        "silver_breweries": make_snapshot(1)
        + make_snapshot(2, "copies", "conflicts")
        + make_snapshot(4, "null")
        + make_snapshot(6),
        "bronze_breweries": [
            *make_snapshot(6, "null"),
            *make_snapshot(7),
            *make_snapshot(8, "copies"),
            *make_snapshot(11, "copies", "conflicts", "null", "null"),
            *make_snapshot(12, "null", "no ids"),
            *make_snapshot(13),
            *make_snapshot(14, "conflicts"),
        ],
        "bronze_reloads": [
            *make_reload(7, 1, "copies"),
            *make_reload(7, 2, "null"),
            *make_reload(9, 2),
            *make_reload(11, 3, "conflicts"),
            *make_reload(11, 4),
        ],
        "feed_pages": _generate_responses(rng),
        "listing_reviews": [
            {
                "review_id": review_id,
                "reviewed_at": datetime(2025, 2, 1 + review_id % 3),
                "decision": rng.choice(
                    [None, "", "same", "different", "unsure", "Same"]
                ),
                **{
                    name: rng.choice([None, "unlisted", *_IDS[:12]])
                    for name in ("id_a", "id_b")
                },
            }
            for review_id in range(80)
        ],
        "known_types": [{"brewery_type": name} for name in ("micro", "brewpub", "bar")],
        "known_regions": [
            {
                "country": "Lo",
                "region": "01",
                **dict(zip(_BOUNDS, (10.0, 12.0, 45.0, 46.0))),
            },
            {
                "country": "Lo",
                "region": "1",
                **dict(zip(_BOUNDS, (10.0, 12.0, 45.0, None))),
            },
        ],
        "lineitem": [
            {"l_orderkey": 1, "l_linenumber": line} for line in (1, 1, 2, None, None)
        ],
    }


def _record(rng: random.Random, brewery_id: str | None) -> dict:
    coordinates = dict(zip(schemas.COORDINATES, rng.choice(_POSITIONS)))
    return (
        {"id": brewery_id}
        | {name: rng.choice(options) for name, options in _CHOICES.items()}
        | coordinates
    )


def _generate_responses(rng: random.Random) -> list[dict]:
    def make_body(ids: list[str | None]) -> str:
        records = []
        for brewery_id in ids:
            record = _record(rng, brewery_id)
            fields = {
                name: record[name]
                for name in schemas.RAW_FIELDS
                if record[name] is not math.nan
            }
            fields |= {
                name: rng.choice(_EXTRA_FIELDS[name])
                for name in rng.sample(list(_EXTRA_FIELDS), 3)
            }
            records.append(
                dict(rng.sample(list(fields.items()), len(fields) - 2))
                | {"id": brewery_id}
            )
        return json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    duplicate_body = make_body(_IDS[4:8])
    rows = [
        *[
            make_response(1, make_body(_IDS[:4])),
            make_response(2, "[]", status=503),
            make_response(2, duplicate_body, attempt=3),
        ],
        *[
            make_response(3, duplicate_body),
            make_response(4, "[ ]\n"),
            make_response(5, make_body(_IDS[:2])),
            make_response(6, None, status=None),
        ],
        *[
            make_response(0, "[]"),
            make_response(-1, make_body(_IDS[:1])),
            make_response(1, "[]", feed=2),
        ],
        *[
            make_response(page, make_body([f"long{page}"]), feed=3)
            for page in range(1, 12)
        ],
        make_response(12, "[]", feed=3),
        *[make_response(1, "[]", on=2), make_response(1, "[]", on=2, feed=2)],
        *[
            make_response(1, make_body(["a", "a", None]), on=3),
            make_response(2, "[{}]", on=3),
            make_response(3, "[]", on=3),
        ],
        *[
            make_response(1, make_body(["a"]), on=4),
            make_response(3, make_body(["a"]), on=4),
            make_response(2, "[]", on=4, feed=2),
        ],
        *[
            make_response(900, "[]", on=4, feed=3),
            make_response(1, make_body(["a"]), on=4, feed=4),
        ],
        *[
            make_response(1, "[]", on=5),
            make_response(1, "[]", on=5, attempt=2, status=429),
        ],
        *[
            make_response(1, text, on=6, feed=feed)
            for feed, text in enumerate(_BAD_BODIES)
        ],
        make_response(1, None, on=7, status=None),
    ]
    for row in rows:
        row["fetched_at"] += timedelta(minutes=rng.choice([0, 9.99, 10, 25, 1440]))
        row["elapsed_ms"] = row["status"] and rng.choice([None, 5, 80, 2_000_000_000])
    return rows + rng.sample(rows, 10)
