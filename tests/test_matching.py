import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.types import LongType, StringType

from layerlake.operators.components import connected_components
from layerlake.operators.similarity import find_similar_texts
from layerlake.reports.businesses import (
    build_golden_records,
    count_businesses,
    resolve_businesses,
)
from layerlake.reports.duplicates import find_similar_listings
from layerlake.schemas import SILVER_SCHEMA, schema_of
from layerlake.session import create_local_df, settings
from tests.support import day, get_executed_plan, create_df, listing, values


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("crowd", [2, 10_000], ids=["divided", "by length"])
def test_similar_texts_finds_exactly_the_pairs_within_two_edits(spark, crowd):
    rng = random.Random(1)
    alphabet = "abö \U0001f37a"
    texts = {
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 3, 5, 8, 13, 21, 34)
    }
    for _ in range(350):
        text = rng.choice(sorted(texts))
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", rng.choice(alphabet)])
                + text[index + rng.randint(0, 1) :]
            )
        texts.add(text)
    rows = [(rng.choice(["x", "x", "x", None]), text) for text in sorted(texts)]
    expected = {
        (block, frozenset((left, right)), edit_distance(left, right))
        for (block, left), (other_block, right) in combinations(rows, 2)
        if block == other_block
        and abs(len(left) - len(right)) <= 2
        and edit_distance(left, right) <= 2
    }
    names_df = create_local_df(
        spark, rows + rows[:20], schema_of(block=StringType(), name=StringType())
    )
    actual = find_similar_texts(names_df, ["block"], "name", crowd).collect()
    assert {
        (block, frozenset((left, right)), edits) for block, left, right, edits in actual
    } == expected
    assert len(actual) == len(expected) > 200


def test_many_ids_with_same_name_are_paired_exactly_once(spark):
    location = {"country": "Lo", "city": "Ayr", "postal_code": "7"}
    rows = [
        listing(f"b{n}", day_num, **location, name="Hop")
        for n in range(600)
        for day_num in (1, 2)
    ]
    rows += [
        listing("a", 2, **location, name="HOPS"),
        listing("c", 3, **location, name="Hop"),
    ]
    pairs_df = find_similar_listings(create_df(spark, rows))
    assert values(pairs_df.groupBy("name_edits", "days").count()) == [
        (0, 2, 600 * 599 // 2),
        (1, 1, 600),
    ]


def test_connected_components_of_long_chains_hubs_and_random_graphs(spark):
    rng = random.Random(2)
    graphs = {
        "ordered chain": list(pairwise(range(300))),
        "shuffled chain": list(pairwise(rng.sample(range(300), 300))),
        "hub": [(999, leaf) for leaf in range(200)] + [(5, 5), (1000, 1000), (3, 999)],
        None: [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
    }
    expected = {}
    for name, edges in graphs.items():
        components = {node: {node} for edge in edges for node in edge}
        for left, right in edges:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
        expected |= {
            (name, node): min(members)
            for node, members in components.items()
            if node != min(members)
        }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = create_local_df(
        spark, rows, schema_of(graph=StringType(), node=LongType(), other=LongType())
    )
    actual = connected_components(edges_df, ["graph"]).collect()
    assert {(name, node): component for name, node, component in actual} == expected
    assert len(actual) == len(expected)


@pytest.fixture(scope="module")
def listed(spark):
    # The businesses and their contact details are synthetic test data.
    defaults = {"country": "Lo", "region": "A", "city": "Ayr", "brewery_type": "micro"}
    rows = [
        listing("a1", 1, **defaults, name="Old Name", phone="555 010 0001"),
        listing(
            "a1",
            2,
            **defaults,
            name="Heron Tavern",
            phone="(555) 010-0001",
            address_1="1 Elm",
            address_2="Rear",
        ),
        listing(
            "a2",
            2,
            **defaults,
            name="The HERON Tavren Co",
            phone="5550100001",
            longitude=10.0,
            latitude=45.0,
        ),
        listing(
            "a3",
            3,
            **defaults,
            name="Heron Tavern",
            phone="n/a",
            address_1="1 Elm",
            address_2="Rear",
        ),
        listing(
            "a4",
            3,
            name="Heron Tavren",
            longitude=9.9995,
            latitude=45.0005,
            website_url="http://heron.example",
        ),
        listing(
            "b1",
            1,
            **defaults,
            name="Forge Ales",
            phone="5550100002",
            address_1="2 Oak",
        ),
        listing(
            "b2",
            2,
            **defaults,
            name="Anvil Brewing",
            phone="5550100002",
            address_1="2 oak ",
        ),
        listing(
            "neighbour",
            1,
            **defaults,
            name="Badger Kitchen",
            address_1="1 Elm",
            longitude=10.0,
            latitude=45.0,
        ),
        listing(
            "outlet",
            1,
            **defaults | {"city": "Bo"},
            name="Heron Tavern",
            phone="5550100001",
            address_1="1 Elm",
        ),
        listing("short1", 1, **defaults, name="Bar 1", postal_code="7"),
        listing("short2", 1, **defaults, name="Bar 2", postal_code="7"),
        listing("unnamed1", 1, **defaults, phone="000-000-0000", postal_code="7"),
        listing("unnamed2", 1, **defaults, phone="000-000-0000", postal_code="7"),
        listing(None, 1, **defaults, name="Heron Tavern"),
    ]
    return create_df(spark, rows + rows[:3], SILVER_SCHEMA)


@pytest.fixture(scope="module")
def resolved(listed):
    return resolve_businesses(listed)


def test_listings_merge_only_on_name_with_supporting_evidence_or_on_phone_and_address(
    resolved,
):
    merged = {
        key: business_id
        for key, business_id in values(resolved, "id", "business_id")
        if key != business_id
    }
    assert merged == {"a2": "a1", "a3": "a1", "a4": "a1", "b2": "b1"}


def test_golden_record_takes_each_field_from_best_source(resolved):
    records = {
        row["business_id"]: row.asDict()
        for row in build_golden_records(resolved).collect()
    }
    expected = {
        "name": "Heron Tavern",
        "region": "A",
        "address_1": "1 Elm",
        "address_2": "Rear",
        "longitude": 9.9995,
        "latitude": 45.0005,
        "phone": "(555) 010-0001",
        "website_url": "http://heron.example",
        "listing_count": 4,
        "first_seen": day(1),
        "last_seen": day(3),
    }
    assert {column: records["a1"][column] for column in expected} == expected
    assert records["b1"]["name"] == "Anvil Brewing"


def test_businesses_are_counted_on_the_days_they_are_listed(spark, listed, resolved):
    counts_df = count_businesses(listed, resolved).filter("region = 'A'")
    actual = values(counts_df, "snapshot_date", "business_count", "listing_count")
    assert actual == [(day(1), 8, 8), (day(2), 2, 3), (day(3), 1, 2)]


@pytest.mark.parametrize(
    "position",
    [{}, {"longitude": 10.0, "latitude": 45.0}],
    ids=["one area", "one spot"],
)
def test_short_names_do_not_match_on_shared_token(spark, position):
    location = {"country": "Lo", "city": "Ayr", "postal_code": "7", **position}
    names = ["Oak", "Elk", "Elm", "Owl"]
    rows = [
        listing(
            name,
            **location,
            name=f"{name} Brewing",
            phone=f"555010000{n}",
            address_1=f"{n} Main",
        )
        for n, name in enumerate(names)
    ]
    assert values(
        resolve_businesses(create_df(spark, rows, SILVER_SCHEMA)), "business_id"
    ) == sorted(names)


def test_injected_duplicates_resolve_to_original_business(spark):
    # The names and their typos are synthetic test data.
    rng, rows = random.Random(3), []
    for i in range(300):
        name = "".join(rng.choices("aeioulmnrst", k=rng.randint(5, 8))) + " Brewing"
        for variant in range(1 + i % 4):
            contacts = {
                "phone": f"555{i:04}{variant // 2}",
                "address_1": f"{i} Main {(variant + 1) // 2}",
            }
            rows.append(
                listing(
                    f"{i}/{variant}",
                    name=name,
                    country="Lo",
                    city="Ayr",
                    postal_code="7",
                    **contacts,
                )
            )
            index = rng.randrange(len(name))
            name = name[:index] + rng.choice("xyz") + name[index + rng.randrange(2) :]
    actual = values(
        resolve_businesses(create_df(spark, rows, SILVER_SCHEMA)), "id", "business_id"
    )
    assert [
        (key, business_id)
        for key, business_id in actual
        if business_id != key.partition("/")[0] + "/0"
    ] == []


def test_skewed_name_bucket_is_distributed_across_tasks(spark):
    short_names = [f"ab{letter}" for letter in "cdefg"]
    long_names = [f"ab{chr(0x4E00 + i)}x" for i in range(100)]
    long_names += [f"abc{chr(0x4E00 + i)}y" for i in range(100)]
    names_df = create_local_df(
        spark,
        [(name,) for name in short_names + long_names],
        schema_of(name=StringType()),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = find_similar_texts(names_df, [], "name", slice_pairs=50)
        assert "hashpartitioning(_seat" in get_executed_plan(pairs_df)
        pairs = {frozenset(pair) for pair in values(pairs_df, "text_a", "text_b")}
    assert pairs == {
        frozenset(pair)
        for pair in combinations(short_names + long_names, 2)
        if edit_distance(*pair) <= 2
    }
