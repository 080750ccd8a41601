"""Entity matching for pairs of listings, trained on manual review decisions."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    exp,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from layerlake.breweries import drop_null_ids
from layerlake.functions.geo import spatial_blocking_keys
from layerlake.functions.text import (
    composite_key,
    match_key,
    tokenize_name,
    phone_key,
    website_host,
)
from layerlake.operators.joins import null_safe_join
from layerlake.schemas import DAY
from layerlake.workspace import materialize

_PAIR_KEYS = ("id_a", "id_b")
_MATCH_ATTRIBUTE_TYPES = (
    "phone",
    "address",
    "area",
    "town",
    "spot",
    "website",
    "host",
    "name",
)

logger = logging.getLogger(__name__)


def get_latest_decisions(reviews: DataFrame) -> DataFrame:
    """Return the `known_same` label for each reviewed pair of distinct ids, with the smaller id first.

    Uses the latest non-null decision, breaking ties by the highest `review_id`. Any decision other
    than exactly `same` or `different` yields a null label.
    """
    latest_decision = F.max(
        when(isnotnull("decision"), struct("reviewed_at", "review_id", "decision"))
    )["decision"]
    return (
        reviews.filter("id_a != id_b")
        .groupBy(least(*_PAIR_KEYS).alias("id_a"), greatest(*_PAIR_KEYS).alias("id_b"))
        .agg(
            when(latest_decision == "same", True)
            .when(latest_decision == "different", False)
            .alias("known_same")
        )
    )


def score_pairs(
    listings: DataFrame, reviews: DataFrame, folds: int = 10, reg_param: float = 3.0
) -> DataFrame:
    """Score the reviewed pairs whose ids both appear in `listings`.

    Returns each pair with `known_same`, a `match_score` from 0 to 1 and `predicted_same`.

    The model is a logistic regression on the attributes the two ids share. Pairs are hashed into
    `folds` folds, and each fold is scored by a model trained on the others. Features are binary,
    so Spark aggregates the labelled pairs to one count per combination. Only those counts are
    collected for training, so driver memory does not grow with the data.
    """
    pairs = _with_features(get_latest_decisions(reviews), drop_null_ids(listings))
    pairs = materialize(
        pairs.withColumn("fold", pmod(xxhash64(*_PAIR_KEYS), folds).cast("int")),
        "pair-features",
    )
    feature_counts = (
        pairs.filter(isnotnull("known_same"))
        .groupBy("fold", "features", "known_same")
        .count()
        .collect()
    )
    weights = array(
        *[
            _fit_logistic_regression(
                [row for row in feature_counts if row["fold"] != fold], reg_param
            )
            for fold in range(folds)
        ]
    )
    terms = zip_with(
        "features",
        weights[col("fold")],
        lambda feature, weight: feature * zeroifnull(weight),
    )
    score = 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))
    return pairs.select(
        *_PAIR_KEYS,
        "known_same",
        score.alias("match_score"),
        (score >= 0.5).alias("predicted_same"),
    )


def precision_and_recall(pairs: DataFrame) -> DataFrame:
    """Compute precision, recall and accuracy of `predicted_same` against `known_same` on labelled pairs."""
    label = col("known_same")
    prediction = col("predicted_same")
    true_positives = count_if(label & prediction)
    return pairs.filter(label.isNotNull()).agg(
        count("*").alias("labelled"),
        try_divide(true_positives, count_if(prediction)).alias("precision"),
        try_divide(true_positives, count_if(label)).alias("recall"),
        try_divide(count_if(label == prediction), count("*")).alias("accuracy"),
    )


def save_and_log_match_metrics(scored_pairs: DataFrame) -> DataFrame:
    """Materialize held-out scores in the shared workspace, log their metrics and return the scores."""
    materialized_df = materialize(scored_pairs, "match-scores")
    logger.info(
        "held-out matches: %s", precision_and_recall(materialized_df).first().asDict()
    )
    return materialized_df


def _with_features(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Filter to pairs with both ids in `listings` and add `features`.

    The features are an intercept, a match flag per attribute type and two name edit distance flags.
    """
    attributes = materialize(_extract_match_attributes(listings), "listing-clues")
    latest_name = F.max(
        struct(DAY, array_join(tokenize_name("name"), "").alias("name"))
    )["name"]
    listing_summaries = (
        listings.groupBy("id")
        .agg(latest_name.alias("name"))
        .join(attributes.groupBy("id").count(), "id", "left")
    )
    for side in "ab":
        pairs = null_safe_join(
            pairs,
            listing_summaries.toDF(f"id_{side}", f"name_{side}", f"clues_{side}"),
            [f"id_{side}"],
        )
    pairs = materialize(pairs, "reviewed-pairs")
    edit_distance = when(length("name_a") > 4, levenshtein("name_a", "name_b", 4))
    conditions = [
        lit(True),
        *[array_contains("shared", attr_type) for attr_type in _MATCH_ATTRIBUTE_TYPES],
        edit_distance.between(0, 2),
        edit_distance >= 0,
    ]
    features = array(
        *[condition.eqNullSafe(True).cast("int") for condition in conditions]
    ).alias("features")
    return pairs.join(
        _find_shared_attribute_types(pairs, attributes), list(_PAIR_KEYS), "left"
    ).select(*_PAIR_KEYS, "known_same", features)


def _extract_match_attributes(listings: DataFrame) -> DataFrame:
    """Return each id's distinct, non-empty match attributes across all days as `kind` and `value`."""
    town_keys = [match_key("country"), match_key("city")]
    attributes = [
        ("phone", phone_key("phone")),
        ("address", composite_key("address", *town_keys, match_key("address_1"))),
        ("area", composite_key("area", *town_keys, match_key("postal_code"))),
        ("town", composite_key("town", *town_keys)),
        *[("spot", blocking_key) for blocking_key in spatial_blocking_keys()],
        ("website", match_key("website_url")),
        ("host", website_host("website_url")),
        ("name", array_join(tokenize_name("name"), "")),
    ]
    exploded = inline(
        array(
            *[
                struct(lit(attr_type).alias("kind"), value.alias("value"))
                for attr_type, value in attributes
            ]
        )
    )
    return (
        listings.drop(DAY)
        .distinct()
        .select("id", exploded)
        .filter("value != ''")
        .distinct()
    )


def _find_shared_attribute_types(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the attribute types for which both ids of a pair share a value.

    The join starts from the id with fewer attributes to limit fan-out on skewed ids.
    """
    ordered_ids = when(col("clues_a") <= col("clues_b"), array(*_PAIR_KEYS)).otherwise(
        array("id_b", "id_a")
    )
    candidates = null_safe_join(
        pairs.select(
            *_PAIR_KEYS, ordered_ids[0].alias("id"), ordered_ids[1].alias("other")
        ),
        attributes,
        ["id"],
    )
    shared = null_safe_join(
        candidates,
        attributes.withColumnRenamed("id", "other"),
        ["other", "kind", "value"],
        "left_semi",
    )
    return shared.groupBy(*_PAIR_KEYS).agg(collect_set("kind").alias("shared"))


def _fit_logistic_regression(feature_counts: list, reg_param: float) -> Column:
    """Fit an L2-regularized logistic regression and return its weights as an array literal.

    A fixed upper bound on the Hessian guarantees that every step reduces the loss.
    """
    if not feature_counts:
        return array().cast("array<double>")
    _, features, labels, counts = (
        np.array(column, float) for column in zip(*sorted(feature_counts))
    )
    weights = np.zeros(features.shape[1])
    inv_hessian_bound = np.linalg.inv(
        features.T * counts @ features / 4 + reg_param * np.eye(len(weights))
    )
    while True:
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        step = inv_hessian_bound @ (
            features.T @ (counts * residuals) - reg_param * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            return lit(weights.tolist())
