import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import numpy as np
import pytest

from layerlake.learning.anomalies import score_snapshots, get_anomalous_days
from layerlake.learning.brewery_types import predict_types
from layerlake.learning.evaluation import compute_accuracy
from layerlake.learning.matching import precision_and_recall, score_pairs
from layerlake.learning.regions import predict_regions
from layerlake.learning.territories import cluster_territories
from layerlake.queries import expected_sql, identity, models
from layerlake.schemas import REVIEW_SCHEMA, SILVER_SCHEMA
from layerlake.session import create_local_df
from tests.awkward import SCHEMAS
from tests.support import day, create_df, listing, run_sql, values


@pytest.fixture
def known_types(spark):
    return create_df(
        spark,
        [{"brewery_type": name} for name in ("bar", "brewpub", "micro")],
        SCHEMAS["known_types"],
    )


def create_points_df(spark, points):
    return create_df(
        spark,
        [listing(None, longitude=x, latitude=y) for x, y in points],
        SILVER_SCHEMA,
    )


@pytest.mark.parametrize("count", [13, 600])
def test_territory_clustering_converges_with_no_empty_clusters(spark, count):
    rng = random.Random(count)
    centre_longitudes = rng.choices([-120, 10, 170], k=count)
    points = np.array(
        [(rng.gauss(longitude, 2), rng.gauss(40, 3)) for longitude in centre_longitudes]
    )
    invalid_points = [(0.0, 0.0), (None, 1.0), (181.0, 1.0), (math.nan, 1.0)]
    actual = np.array(
        values(
            cluster_territories(
                create_points_df(spark, points.tolist() * 2 + invalid_points)
            )
        )
    )
    centroids = actual[:, 1:3]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    clusters = [
        points[squared_distances.argmin(axis=1) == index] for index in range(12)
    ]

    assert actual[:, 0].tolist() == list(range(1, 13)) and centroids.tolist() == sorted(
        centroids.tolist()
    )
    assert (
        actual[:, 3].tolist() == [len(cluster) for cluster in clusters]
        and actual[:, 3].min() >= 1
    )
    assert actual[:, 4] == pytest.approx(
        [
            ((cluster - centroid) ** 2).sum()
            for cluster, centroid in zip(clusters, centroids)
        ]
    )
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        >= 0.99 * actual[:, 4].sum()
    )


def test_fewer_points_than_clusters_gives_one_territory_per_distinct_point(spark):
    territories_df = cluster_territories(
        create_points_df(spark, [(2.0, 1.0), (1.0, 5.0), (2.0, 1.0)])
    )
    assert values(territories_df) == [(1, 1.0, 5.0, 1, 0.0), (2, 2.0, 1.0, 1, 0.0)]


def test_type_predictions_meet_average_baseline_accuracy(spark, data_dir):
    folder = data_dir / "sf0.01"
    predictions_df = models.type_imputation(spark, str(folder))
    labels = {
        key: label for key, label in values(predictions_df, "id", "known_type") if label
    }
    names_sql = "SELECT id, first(name ORDER BY snapshot_date DESC, name) FROM bronze_breweries GROUP BY 1"
    latest_names = run_sql(names_sql, folder)
    last_words = {
        key: "".join((name or "").lower().split()[-1:])
        for key, name in zip(*latest_names.to_pydict().values())
    }
    label_counts = Counter(labels.values())
    counts_by_word = defaultdict(Counter)
    for key, label in labels.items():
        counts_by_word[last_words[key]][label] += 1

    def get_most_common_label(counts: Counter) -> str:
        return min(counts, key=lambda label: (-counts[label], label))

    last_word_correct = sum(
        label
        == get_most_common_label(
            counts_by_word[last_words[key]] - Counter([label]) or label_counts
        )
        for key, label in labels.items()
    )
    metrics = compute_accuracy(predictions_df, "known_type", "predicted_type").first()
    assert metrics["labelled"] == len(labels) >= 500
    assert metrics["correct"] >= (last_word_correct + max(label_counts.values())) / 2
    assert set(values(predictions_df, "predicted_type")) <= set(label_counts)


def test_type_prediction_has_no_label_leakage(spark, known_types):
    other_rows = [
        listing(f"m{n}", name=f"Hill {n} Brewing", brewery_type="micro")
        for n in range(60)
    ]
    other_rows += [
        listing(f"p{n}", name=f"Hill {n} Kitchen", brewery_type="brewpub")
        for n in range(40)
    ]
    other_rows += [
        listing("unnamed"),
        listing("typo", name="Fox Kitchen", brewery_type="Brewpub"),
    ]
    for label in ("bar", "micro", None):
        df = create_df(
            spark,
            [*other_rows, listing("x", name="Unique Kitchen", brewery_type=label)],
        )
        actual = {key: pair for key, *pair in values(predict_types(df, known_types))}
        assert actual["x"] == [label, "brewpub"]
        assert (actual["unnamed"], actual["typo"]) == (
            [None, "micro"],
            [None, "brewpub"],
        )


def test_sole_labelled_id_gets_null_prediction(spark, known_types):
    df = create_df(spark, [listing("a", brewery_type="bar"), listing("b")])
    assert values(predict_types(df, known_types)) == [
        ("a", "bar", None),
        ("b", None, "bar"),
    ]


def test_type_prediction_supports_1000_classes(spark):
    labels = [f"type{i}" for i in range(1000)]
    df = create_df(
        spark,
        [
            listing(f"{label}/{n}", name=label, brewery_type=label)
            for label in labels
            for n in range(3)
        ],
    )
    known_types_df = create_df(
        spark, [{"brewery_type": label} for label in labels], SCHEMAS["known_types"]
    )
    assert (
        compute_accuracy(
            predict_types(df, known_types_df), "known_type", "predicted_type"
        ).first()["correct"]
        == 3000
    )


def test_match_model_meets_rule_based_baseline_accuracy(spark, data_dir):
    folder = data_dir / "sf0.1"
    contacts_sql = """SELECT id, unnest([
        if(regexp_matches(digits, '.{7}') AND replace(digits, digits[1], '') != '', digits, NULL),
        nullif(lower(trim(country)), '') || '|' || nullif(lower(trim(city)), '') || '|' || nullif(lower(trim(line)), '')
    ]) FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, coalesce(address_1, street) AS line
             FROM bronze_breweries)"""
    contacts = defaultdict(set)
    for key, contact in zip(*run_sql(contacts_sql, folder).to_pydict().values()):
        contacts[key] |= {contact} - {None}
    candidates = run_sql(expected_sql("duplicate_candidates"), folder).to_pydict()
    candidates = set(zip(candidates["id_a"], candidates["id_b"]))
    scored_df = identity.match_model(spark, str(folder))
    labelled = values(
        scored_df.filter("known_same IS NOT NULL"), "id_a", "id_b", "known_same"
    )
    baseline = np.mean(
        [
            label == bool((a, b) in candidates or contacts[a] & contacts[b])
            for a, b, label in labelled
        ]
    )
    assert (
        len(labelled) >= 500
        and precision_and_recall(scored_df).first()["accuracy"] >= baseline
    )
    assert scored_df.filter("match_score BETWEEN 0 AND 1").count() == scored_df.count()


def test_match_score_has_no_label_leakage(spark):
    listings = [
        listing(f"{side}{n}", name=f"Name {n} {side * 9 * (n % 2)}")
        for n in range(40)
        for side in "ab"
    ]
    listings_df = create_df(spark, listings, SILVER_SCHEMA)
    base_reviews = [
        (f"b{n}", f"a{n}", ["same", "different"][n % 2]) for n in range(1, 40)
    ]
    base_reviews += [
        ("a1", "a1", "same"),
        ("a1", None, "same"),
        ("a1", "unlisted", "same"),
        ("a0", "b0", "unsure"),
    ]
    results = []
    for decision in ("same", "different"):
        reviews = [*base_reviews, ("b0", "a0", decision), ("a0", "b0", None)]
        reviews_df = create_local_df(
            spark,
            [(n, *review, datetime(2025, 1, 1)) for n, review in enumerate(reviews)],
            REVIEW_SCHEMA,
        )
        results.append(values(score_pairs(listings_df, reviews_df)))
    assert len(results[0]) == 40 and [scores[0][2] for scores in results] == [
        True,
        False,
    ]
    assert results[0][0][3] == results[1][0][3] > 0.5


def test_region_accuracy_is_within_tolerance_of_nearest_median_baseline(
    spark, data_dir
):
    predictions_df = models.region_imputation(spark, str(data_dir / "sf0.01"))
    labelled = [row for row in predictions_df.collect() if row.known_region]
    points_by_region = defaultdict(list)
    for row in labelled:
        points_by_region[row.country, row.known_region].append(
            (row.longitude, row.latitude)
        )
    medians = {
        location: [median(axis) for axis in zip(*points)]
        for location, points in points_by_region.items()
    }

    def find_nearest_region(row) -> str:
        point = (row.longitude, row.latitude)
        country_regions = sorted(
            location for location in medians if location[0] == row.country
        )
        return min(
            country_regions, key=lambda location: math.dist(medians[location], point)
        )[1]

    baseline = sum(
        find_nearest_region(row) == row.known_region for row in labelled
    ) / len(labelled)
    assert (
        compute_accuracy(predictions_df, "known_region", "predicted_region").first()[
            "accuracy"
        ]
        >= baseline - 0.05
    )
    assert all(
        (row.country, row.predicted_region) in points_by_region
        for row in labelled
        if row.predicted_region
    )


def test_region_prediction_has_no_label_leakage(spark):
    def make_site(key, country, region, longitude):
        return listing(
            key, country=country, region=region, longitude=longitude, latitude=45.0
        )

    rows = [make_site(f"w{n}", "Lo", "West", 10 + n / 100) for n in range(20)]
    rows += [make_site(f"e{n}", "Lo", "East", 20 + n / 100) for n in range(20)]
    rows += [make_site("misfiled", "Lo", "Nowhere", 19 + n / 1000) for n in range(50)]
    rows += [
        make_site("unfiled", "Lo", "", 10.1),
        make_site("alone", "Hi", "Peak", 10.1),
    ]
    actual = set(
        values(
            predict_regions(create_df(spark, rows, SILVER_SCHEMA)),
            "id",
            "known_region",
            "predicted_region",
        )
    )
    assert {row for row in actual if row[1] not in ("West", "East")} == {
        ("misfiled", "Nowhere", "East"),
        ("unfiled", None, "West"),
        ("alone", "Peak", None),
    }


def test_region_prediction_falls_back_to_other_ids_in_same_fold(spark):
    rows = [
        listing(key, country="Lo", region=key.upper(), longitude=1.0, latitude=1.0)
        for key in "ab"
    ]
    predictions_df = predict_regions(create_df(spark, rows, SILVER_SCHEMA), folds=1)
    assert values(predictions_df, "id", "predicted_region") == [("a", "B"), ("b", "A")]


def test_anomalies_are_flagged_for_affected_region_and_date(spark):
    rng, rows = random.Random(4), []
    for day_num in range(1, 11):
        for region, size in (
            ("cut", 200),
            ("retyped", 200),
            ("blanked", 200),
            ("gone", 60),
            ("tiny", 3),
        ):
            size = {("cut", 5): 80, ("gone", 8): 0, ("tiny", 9): 1}.get(
                (region, day_num), size
            )
            for i in range(size):
                brewery_type = (
                    "closed"
                    if (region, day_num) == ("retyped", 6) and i % 2
                    else ["micro", "bar"][i % 5 == 0]
                )
                phone = (
                    None if (region, day_num) == ("blanked", 7) or i % 10 == 0 else "1"
                )
                if rng.random() > 0.01:
                    fields = {
                        "country": "Lo",
                        "region": region,
                        "brewery_type": brewery_type,
                        "phone": phone,
                    }
                    rows.append(listing(f"{region}{i}", day_num, **fields))
    scores_df = score_snapshots(create_df(spark, rows + rows[-300:], SILVER_SCHEMA))
    flagged_df = scores_df.filter("is_anomaly AND scope = 'location'")
    assert values(flagged_df, "snapshot_date", "region") == [
        (day(5), "cut"),
        (day(6), "retyped"),
        (day(7), "blanked"),
        (day(8), "gone"),
    ]
    anomalous_days = get_anomalous_days(scores_df)
    assert sorted(anomalous_days) == [day(5), day(6), day(7), day(8)]
    assert "share without phone is 1.00" in anomalous_days[day(7)]
