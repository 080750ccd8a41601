"""Streaming jobs that track breweries across snapshots. Each stores its tables and checkpoint under `root`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, size, struct
from pyspark.sql.types import DateType, LongType, StringType

from layerlake import schemas
from layerlake.breweries import drop_null_ids, add_location_columns
from layerlake.schemas import DATE_SCHEMA, DAY, GROUP, schema_of
from layerlake.session import cached
from layerlake.sources.upserts import UpsertTable
from layerlake.streaming.arrivals import FileStreamSource

_GROUP_SCHEMA = schema_of(**dict.fromkeys(GROUP, StringType()))
_COUNTS_SCHEMA = schema_of(_GROUP_SCHEMA, brewery_count=LongType())
_MEMBER_SCHEMA = schema_of(DATE_SCHEMA, _GROUP_SCHEMA, id=StringType())
_MEMBER_KEY = ("id", *GROUP)
_REGISTRY_SCHEMA = schema_of(
    id=StringType(),
    first_seen=DateType(),
    last_seen=DateType(),
    days_seen=LongType(),
    first_name=StringType(),
)


def track_listings(raw: FileStreamSource, root: str) -> DataFrame:
    """Maintain and return a registry of each id's first and last seen dates, accounting for late-arriving rows.

    The state for an id holds one entry per distinct date, regardless of its row count.
    """
    registry_table = UpsertTable(
        raw.spark, f"{root}/register", _REGISTRY_SCHEMA, ("id",)
    )
    earliest = F.min(struct(DAY, isnull("name").alias("is_unnamed"), "name"))
    listings = (
        drop_null_ids(raw.read(schemas.BRONZE_SCHEMA))
        .groupBy("id")
        .agg(
            earliest[DAY].alias("first_seen"),
            F.max(DAY).alias("last_seen"),
            size(collect_set(DAY)).cast("long").alias("days_seen"),
            earliest["name"].alias("first_name"),
        )
    )
    raw.process(listings, f"{root}/checkpoint", registry_table.upsert)
    return registry_table.read()


def track_current_counts(raw: FileStreamSource, root: str) -> DataFrame:
    """Maintain and return brewery counts by type and location, using each id's latest snapshot date.

    A membership table stores the latest date and groups of each id. Each micro-batch scans it for
    the ids in the batch, upserts their changes, and applies the resulting deltas to the stored counts.
    """
    counts_table = UpsertTable(raw.spark, f"{root}/counts", _COUNTS_SCHEMA, GROUP)
    # Compact often: each full snapshot updates every member, so stale rows accumulate quickly.
    members_table = UpsertTable(
        raw.spark, f"{root}/members", _MEMBER_SCHEMA, _MEMBER_KEY, compact_every=4
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(*_MEMBER_KEY).agg(F.max(DAY).alias(DAY))
        ) as latest_df:
            stored_df = members_table.read(batch_id, matching=latest_df.select("id"))
            with cached(_membership_changes(latest_df, stored_df)) as changes:
                members_table.upsert(changes, batch_id, remove=col("gain") < 0)
                deltas = (
                    changes.filter("gain != 0")
                    .groupBy(*GROUP, "gain")
                    .agg(F.sum("gain").alias("brewery_count"))
                )
                is_empty = col("brewery_count") == 0
                counts_table.accumulate(
                    deltas.drop("gain"),
                    batch_id,
                    {"brewery_count": F.sum},
                    remove=is_empty,
                )

    memberships = add_location_columns(
        drop_null_ids(raw.read(schemas.BRONZE_SCHEMA))
    ).select(DAY, *_MEMBER_KEY)
    raw.process(memberships, f"{root}/checkpoint", process_batch)
    return counts_table.read()


def _membership_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return membership changes: `gain` is 1 if an id joins a group, -1 if it leaves, and 0 if only its date advances.

    Each input has at most one row per id and group. Keys present in both are deduplicated to the stored row.
    """
    df = incoming_df.withColumn("is_stored", lit(False)).unionByName(
        stored_df.withColumn("is_stored", lit(True))
    )
    id_window = Window.partitionBy("id").orderBy(*GROUP)
    group_window = id_window.rangeBetween(Window.currentRow, Window.currentRow)
    all_groups_window = id_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = df.select(
        "*",
        F.max("is_stored").over(group_window).alias("was_member"),
        F.max(DAY).over(group_window).alias("last_seen"),
        F.max(DAY).over(all_groups_window).alias("newest_day"),
    ).filter("is_stored = was_member")
    is_member = col("last_seen") == col("newest_day")
    return (
        candidates.withColumn(
            "gain", is_member.cast("long") - col("was_member").cast("long")
        )
        .filter((col("gain") != 0) | (col("last_seen") > col(DAY)))
        .select(col("last_seen").alias(DAY), *_MEMBER_KEY, "gain")
    )
