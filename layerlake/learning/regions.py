"""Predict a brewery's region from its country and coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    get,
    hypot,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from layerlake.functions.geo import has_valid_coordinates
from layerlake.functions.rows import top_value_by_weight
from layerlake.functions.text import empty_to_null
from layerlake.operators.conform import drop_null_rows
from layerlake.operators.joins import null_safe_join
from layerlake.schemas import COORDINATES
from layerlake.workspace import materialize

_SITE_COLUMNS = ("id", "country", *COORDINATES)
_CELL_KEYS = ("cell_x", "cell_y", "country")


def predict_regions(
    listings: DataFrame, folds: int = 10, cell_degrees: float = 0.25, min_votes: int = 2
) -> DataFrame:
    """Return each site with its `known_region`, if any, and a `predicted_region` in the same country.

    The prediction is the most common region among labelled sites in the same grid cell, provided
    it has at least `min_votes` votes. This handles borders of any shape. Otherwise it falls back to
    the region with the nearest median position. Ids are hashed into `folds` folds, and each fold is
    predicted only from the others, so every prediction is held out. If the other folds have no
    labels for a country, the label of any other id in that country is used.
    """
    sites = (
        drop_null_rows(listings, "id", "country")
        .filter(has_valid_coordinates())
        .groupBy(*_SITE_COLUMNS)
        .agg(F.min(empty_to_null("region")).alias("known_region"))
        .withColumn("fold", pmod(xxhash64("id"), folds).cast("int"))
        .withColumn("cell_x", floor(col("longitude") / cell_degrees))
        .withColumn("cell_y", floor(col("latitude") / cell_degrees))
    )
    sites = materialize(sites, "sites")
    labelled_sites = drop_null_rows(sites, "known_region")
    with_votes = null_safe_join(
        sites,
        _majority_region_by_cell(labelled_sites, folds, min_votes),
        [*_CELL_KEYS, "fold"],
        "left",
    )
    with_centres = null_safe_join(
        with_votes, _region_centres(labelled_sites, folds), ["country", "fold"], "left"
    )

    def distance_to_region(centre: Column) -> Column:
        distance = hypot(*[centre[axis] - col(axis) for axis in COORDINATES])
        return struct(
            distance.alias("distance"), centre["known_region"].alias("region")
        )

    nearest_region = array_min(transform("centres", distance_to_region))["region"]
    example = struct("id", "known_region")
    examples = labelled_sites.groupBy("country").agg(
        array(F.min(example), F.max(example)).alias("examples")
    )
    fallback_region = get(
        F.filter("examples", lambda candidate: candidate["id"] != col("id")), 0
    )["known_region"]
    prediction = coalesce("majority", nearest_region, fallback_region).alias(
        "predicted_region"
    )
    return null_safe_join(with_centres, examples, ["country"], "left").select(
        *_SITE_COLUMNS, "known_region", prediction
    )


def _majority_region_by_cell(
    labelled_sites: DataFrame, folds: int, min_votes: int
) -> DataFrame:
    """For each grid cell and fold, return the most common region among sites in the other folds."""
    return (
        labelled_sites.groupBy(*_CELL_KEYS, "known_region")
        .agg(
            array(*[count_if(col("fold") != fold) for fold in range(folds)]).alias(
                "votes_by_fold"
            )
        )
        .select(
            *_CELL_KEYS,
            "known_region",
            posexplode("votes_by_fold").alias("fold", "votes")
        )
        .filter(col("votes") >= min_votes)
        .groupBy(*_CELL_KEYS, "fold")
        .agg(top_value_by_weight("known_region", "votes").alias("majority"))
    )


def _region_centres(labelled_sites: DataFrame, folds: int) -> DataFrame:
    """For each country and fold, list each region's approximate median position over the other folds."""

    def median_position(fold: int) -> Column:
        is_training_row = col("fold") != fold
        return struct(
            *[
                percentile_approx(when(is_training_row, col(axis)), 0.5, 200).alias(
                    axis
                )
                for axis in COORDINATES
            ]
        )

    return (
        labelled_sites.groupBy("country", "known_region")
        .agg(array(*map(median_position, range(folds))).alias("centre_by_fold"))
        .select(
            "country",
            "known_region",
            posexplode("centre_by_fold").alias("fold", "centre"),
        )
        .filter(col("centre.longitude").isNotNull())
        .groupBy("country", "fold")
        .agg(collect_list(struct("known_region", "centre.*")).alias("centres"))
    )
