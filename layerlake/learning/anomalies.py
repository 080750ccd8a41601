"""Detect snapshots that deviate from each location's historical baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    greatest,
    grouping,
    inline,
    lit,
    max_by,
    nullifzero,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from layerlake.breweries import drop_null_ids, add_location_columns
from layerlake.functions.geo import has_valid_coordinates
from layerlake.functions.text import is_blank
from layerlake.operators.calendar import fill_missing_days, get_snapshot_dates
from layerlake.schemas import DAY, LOCATION

VOLUME = "volume"
TYPE_MIX = "type_mix"
COMPLETENESS = "completeness"

_SCOPE_KEYS = ("scope", *LOCATION)
_SERIES_KEYS = (*_SCOPE_KEYS, "aspect", "measure")
_COMPLETENESS_COLUMNS = (
    "name",
    "city",
    "postal_code",
    "address_1",
    "phone",
    "website_url",
)

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


def score_snapshots(
    cleaned_df: DataFrame,
    threshold: float = 4.0,
    history: int = 28,
    min_history: int = 3,
) -> DataFrame:
    """Compute daily anomaly scores per location (`scope` 'location') and for the whole directory ('directory').

    The measures are the brewery count, each type's share and each field's blank rate. Each gets a
    robust z-score against its median over the previous `history` snapshots. Medians keep an
    outlier day from skewing the baseline, and the standard deviation is floored at the expected
    sampling noise to avoid false positives in small locations.

    Each row has the highest score per aspect. If one reaches `threshold`, `is_anomaly` is true and
    `reason` names the measure. The baseline uses only earlier days, so a new snapshot can be scored
    before it is published. Scores are null until there are `min_history` earlier snapshots.
    """
    counts_df = fill_missing_days(
        _count_measures(cleaned_df),
        _SERIES_KEYS,
        "count",
        get_snapshot_dates(cleaned_df),
    )
    is_volume = col("aspect") == VOLUME
    history_window = (
        Window.partitionBy(*_SERIES_KEYS).orderBy(DAY).rowsBetween(-history, -1)
    )
    expected = col("expected")
    volume = nullifzero("volume")
    noise_floor = when(is_volume, sqrt(expected) + 1).otherwise(
        sqrt(expected * (1 - expected) / volume) + 1 / volume
    )
    robust_stddev = _MAD_TO_STDDEV * _median(
        transform("past", lambda value: F.abs(value - expected))
    )
    scored_df = (
        counts_df.withColumn(
            "volume",
            F.max(when(is_volume, col("count"))).over(
                Window.partitionBy(DAY, *_SCOPE_KEYS)
            ),
        )
        .withColumn(
            "observed", when(is_volume, col("count")).otherwise(col("count") / volume)
        )
        .withColumn("past", collect_list("observed").over(history_window))
        .withColumn(
            "expected", when(F.size("past") >= min_history, _median(col("past")))
        )
        .withColumn(
            "score",
            F.abs(col("observed") - expected) / greatest(robust_stddev, noise_floor),
        )
    )
    is_anomaly = coalesce(F.max("score") >= threshold, lit(False))
    reason = format_string(
        "%s is %.2f, usually %.2f", "measure", "observed", "expected"
    )
    return scored_df.groupBy(DAY, *_SCOPE_KEYS).agg(
        F.max("volume").alias("brewery_count"),
        F.max(when(is_volume, expected)).alias("expected_count"),
        *[
            F.max(when(col("aspect") == aspect, col("score"))).alias(f"{aspect}_score")
            for aspect in (VOLUME, TYPE_MIX, COMPLETENESS)
        ],
        is_anomaly.alias("is_anomaly"),
        max_by(
            reason, when(col("score") >= threshold, struct("score", "measure"))
        ).alias("reason"),
    )


def get_anomalous_days(scores_df: DataFrame) -> dict[date, str]:
    """Return the dates flagged by `score_snapshots` to block from publishing, each with its top-scoring reason."""
    max_score = greatest(
        *[f"{aspect}_score" for aspect in (VOLUME, TYPE_MIX, COMPLETENESS)]
    )
    reason = concat_ws(": ", concat_ws(" / ", *_SCOPE_KEYS), "reason")
    per_day_df = (
        scores_df.filter("is_anomaly")
        .groupBy(DAY)
        .agg(F.max(struct(max_score, reason.alias("text")))["text"])
    )
    return dict(per_day_df.collect())


def _count_measures(cleaned_df: DataFrame) -> DataFrame:
    """Return one `count` per day, scope, location and measure, after deduplicating listings."""
    blank_flags = {name: is_blank(name) for name in _COMPLETENESS_COLUMNS} | {
        "position": ~has_valid_coordinates().eqNullSafe(True)
    }
    per_type_df = (
        add_location_columns(drop_null_ids(cleaned_df))
        .select(
            DAY,
            "id",
            *LOCATION,
            "brewery_type",
            *[flag.alias(name) for name, flag in blank_flags.items()],
        )
        .distinct()
        .groupBy(DAY, *LOCATION, "brewery_type")
        .agg(
            count("*").alias("listings"),
            *[count_if(name).alias(name) for name in blank_flags],
        )
    )

    def build_measure(aspect: str, name: Column, count_col: str) -> Column:
        return struct(
            lit(aspect).alias("aspect"),
            name.alias("measure"),
            col(count_col).alias("count"),
        )

    measures = array(
        build_measure(VOLUME, lit("number of breweries"), "listings"),
        build_measure(
            TYPE_MIX, format_string("share of type %s", "brewery_type"), "listings"
        ),
        *[
            build_measure(COMPLETENESS, lit(f"share without {name}"), name)
            for name in blank_flags
        ],
    )
    global_keys = [DAY, "aspect", "measure"]
    scope = when(grouping("country") == 1, "directory").otherwise("location")
    return (
        per_type_df.select(DAY, *LOCATION, inline(measures))
        .groupingSets([global_keys, [*global_keys, *LOCATION]], *global_keys, *LOCATION)
        .agg(scope.alias("scope"), F.sum("count").alias("count"))
    )


def _median(values: Column) -> Column:
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, floor((size - 1) / 2).cast("int"))
        + get(ordered, floor(size / 2).cast("int"))
    ) / 2
