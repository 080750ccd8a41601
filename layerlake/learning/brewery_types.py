"""Predict a brewery's type from its name and which optional fields are populated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    nullifzero,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from layerlake.breweries import drop_null_ids
from layerlake.functions.rows import top_value_by_weight
from layerlake.operators.joins import null_safe_join, repartition_for_fanout
from layerlake.schemas import DAY
from layerlake.workspace import materialize

_NO_EVIDENCE_FEATURE = "nothing"
_OPTIONAL_COLUMNS = ("address_1", "longitude", "phone", "website_url")


def predict_types(
    df: DataFrame, known_types_df: DataFrame, prior_weight: float = 5.0
) -> DataFrame:
    """Return each id's `predicted_type`, and its `known_type` if its latest row has an accepted type.

    The model is naive Bayes, stored as a table of feature counts per type and joined back to the
    ids. Subtracting an id's own contribution from those counts gives the exact leave-one-out
    model, so every prediction is held out. Each feature's type distribution is smoothed towards
    the prior with `prior_weight` pseudo-counts, which keeps rare words from dominating.
    """
    examples_df = materialize(_get_latest_examples(df, known_types_df), "examples")
    labelled_df = examples_df.filter(isnotnull("known_type"))
    totals_df = labelled_df.groupBy(col("known_type").alias("label")).agg(
        count("*").alias("total")
    )
    features_df = repartition_for_fanout(examples_df).select(
        "id", "known_type", inline(_weighted_features())
    )
    counts_df = (
        features_df.filter("known_type IS NOT NULL AND weight > 0")
        .groupBy("feature", "known_type")
        .count()
    )
    # A type sharing no feature with an id is predicted only if it has the highest leave-one-out prior, so two suffice.
    top_labels_df = (
        totals_df.orderBy(desc("total"), "label")
        .limit(2)
        .select(lit(_NO_EVIDENCE_FEATURE), "label", lit(1))
    )
    model_df = null_safe_join(
        counts_df.union(top_labels_df).toDF("feature", "label", "count"),
        totals_df,
        ["label"],
    )

    self_count = col("known_type").eqNullSafe(col("label")).cast("int")
    prior = try_divide(
        nullifzero(col("total") - self_count),
        labelled_df.count() - isnotnull("known_type").cast("int"),
    )
    feature_score = col("weight") * log1p(
        (col("count") - self_count) / (prior_weight * prior)
    )
    return (
        null_safe_join(
            features_df, materialize(model_df, "type-model"), ["feature"], "left"
        )
        .groupBy("id", "known_type", "label")
        .agg((F.max(log(prior)) + F.sum(feature_score)).alias("score"))
        .groupBy("id", "known_type")
        .agg(
            top_value_by_weight(when(isnotnull("score"), col("label")), "score").alias(
                "predicted_type"
            )
        )
    )


def _get_latest_examples(df: DataFrame, known_types_df: DataFrame) -> DataFrame:
    """Build one example per id from its latest row, breaking ties by name and then type (ascending, nulls last)."""
    sort_key = struct(
        -unix_date(DAY), isnull("name"), "name", isnull("brewery_type"), "brewery_type"
    )
    presence_flags = concat(
        *[(count(name) > 0).cast("int").cast("string") for name in _OPTIONAL_COLUMNS]
    )
    latest_df = (
        drop_null_ids(df)
        .groupBy("id")
        .agg(F.min(sort_key).alias("row"), presence_flags.alias("details"))
    )
    labels_df = known_types_df.select(col("brewery_type").alias("known_type"))
    return latest_df.join(
        labels_df, col("row.brewery_type") == col("known_type"), "left"
    ).select(
        "id",
        "known_type",
        "details",
        regexp_extract_all(lower(coalesce("row.name", lit(""))), lit(r"\S+"), 0).alias(
            "words"
        ),
    )


def _weighted_features() -> Column:
    """Build weighted features. A name's last word is most predictive; the rest are correlated and so down-weighted."""

    def build_feature(prefix: str, value: Column, weight: float) -> Column:
        return struct(
            concat_ws(" ", lit(prefix), value).alias("feature"),
            lit(weight).alias("weight"),
        )

    last_word = try_element_at("words", lit(-1))
    fallback = build_feature(_NO_EVIDENCE_FEATURE, lit(None), 0.0)
    base_features = array(
        build_feature("last", last_word, 1.0),
        build_feature("details", col("details"), 0.5),
        fallback,
    )
    return concat(
        base_features,
        transform(
            array_distinct("words"), lambda word: build_feature("word", word, 0.25)
        ),
    )
