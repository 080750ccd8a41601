"""Streaming jobs that update bronze, silver and gold. Each stores its checkpoint and state under `state_root`."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, when
from pyspark.sql.types import BooleanType, LongType

from layerlake import schemas
from layerlake.breweries import conform_schema, drop_null_ids
from layerlake.functions.rows import row_hash_128
from layerlake.operators.calendar import get_snapshot_dates
from layerlake.operators.pages import COMPLETE, classify_responses, summarize_feeds
from layerlake.plans.bronze import write_bronze_snapshots
from layerlake.plans.gold import count
from layerlake.plans.outcomes import DONE, days_in_state
from layerlake.plans.silver import clean
from layerlake.schemas import DATE_SCHEMA, DAY, LOCATION, RAW_FIELDS, schema_of
from layerlake.session import cached, create_local_df
from layerlake.sources.journal import Journal
from layerlake.sources.layers import Layer
from layerlake.streaming.arrivals import FileStreamSource

_PROGRESS_SCHEMA = schema_of(
    DATE_SCHEMA,
    feeds=LongType(),
    complete_feeds=LongType(),
    published=BooleanType(),
    record_count=LongType(),
)
_FINGERPRINTED_SCHEMA = schema_of(
    schemas.SILVER_SCHEMA, raw_fingerprint=schema_of(high=LongType(), low=LongType())
)


def ingest_responses(
    responses: FileStreamSource, bronze: Layer, state_root: str
) -> DataFrame:
    """Publish each bronze snapshot as soon as all of its feeds are complete, and return progress per date.

    Responses are validated once, on arrival, and stored by date. Each batch re-evaluates only the dates
    it affects: it overwrites snapshots changed by a retry and unpublishes those that are no longer
    complete.
    """
    staging_table = Layer(
        responses.spark, f"{state_root}/received", schemas.VALIDATED_RESPONSE_SCHEMA
    )
    progress_table = Layer(responses.spark, f"{state_root}/progress", _PROGRESS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = [
            edition.day
            for edition in staging_table.append(
                classify_responses(batch_df), _batch_origin(batch_id)
            )
        ]
        validated_df = staging_table.read(days)
        with cached(summarize_feeds(validated_df)) as feeds:
            progress_rows = _summarize_feed_progress(feeds).collect()
            complete_days = {row[DAY] for row in progress_rows if row["published"]}
            write_bronze_snapshots(validated_df, feeds, bronze, complete_days)
        bronze.withdraw(set(days) - complete_days)
        progress_table.write(
            create_local_df(responses.spark, progress_rows, _PROGRESS_SCHEMA), days
        )

    responses.process(
        responses.read(schemas.RESPONSE_SCHEMA),
        f"{state_root}/checkpoint",
        process_batch,
    )
    return progress_table.read()


def refresh_arriving_days(
    source: FileStreamSource, silver: Layer, gold: Layer, state_root: str
) -> DataFrame:
    """Rebuild silver and gold for every date that receives raw rows, and return the gold counts.

    A batch may contain only part of a snapshot, so rows are staged by date and each affected date is
    validated using all rows received so far. If late data fails validation, the date is unpublished from
    both layers. An `availableNow` run rebuilds each date once, at the end; a run with a trigger interval
    rebuilds after every batch. Processed editions are journaled so pending rebuilds resume after a crash.
    """
    staging_table = Layer(source.spark, f"{state_root}/received", schemas.BRONZE_SCHEMA)
    processed_journal = Journal(source.spark, f"{state_root}/built-on")

    def rebuild_stale_snapshots(candidate_days: Iterable[date] | None = None) -> None:
        latest_editions = {
            edition.day: edition for edition in staging_table.editions(candidate_days)
        }
        processed = processed_journal.editions(latest_editions)
        if stale_days := [
            day
            for day, edition in latest_editions.items()
            if edition not in processed.get(day, ())
        ]:
            cleaned_days = days_in_state(clean(staging_table, silver, stale_days), DONE)
            aggregated_days = days_in_state(count(silver, gold, cleaned_days), DONE)
            gold.withdraw(set(stale_days) - set(aggregated_days))
            silver.withdraw(set(stale_days) - set(cleaned_days))
            processed_journal.record(latest_editions[day] for day in stale_days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        editions = staging_table.append(batch_df, _batch_origin(batch_id))
        if source.interval:
            rebuild_stale_snapshots(edition.day for edition in editions)

    if source.interval:
        rebuild_stale_snapshots()
    source.process(
        source.read(schemas.BRONZE_SCHEMA), f"{state_root}/checkpoint", process_batch
    )
    rebuild_stale_snapshots()
    return gold.read()


def clean_arriving_rows(
    source: FileStreamSource, root: str, state_root: str
) -> DataFrame:
    """Clean and deduplicate raw rows, append them to the location-partitioned table at `root`, and return it.

    Rows without an id are dropped. Duplicates can arrive arbitrarily late, so streaming state could
    never expire. Instead, each row is stored with a fingerprint of its raw values, and each batch is
    anti-joined against the fingerprints for only the dates it affects. This also makes replays idempotent.
    """
    table = Layer(source.spark, root, _FINGERPRINTED_SCHEMA, LOCATION, gather=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch: Spark cannot prune its columns, so even listing its dates would read and clean all of it.
        with cached(batch_df.distinct()) as deduped_df:
            existing_df = table.read(table.days(get_snapshot_dates(deduped_df)))
            table.append(
                deduped_df.join(existing_df, [DAY, "raw_fingerprint"], "left_anti"),
                sized_by=deduped_df,
            )

    fingerprinted_df = drop_null_ids(source.read(schemas.BRONZE_SCHEMA)).withColumn(
        "raw_fingerprint", row_hash_128(RAW_FIELDS)
    )
    source.process(
        conform_schema(fingerprinted_df), f"{state_root}/checkpoint", process_batch
    )
    return table.read().drop("raw_fingerprint")


def _batch_origin(batch_id: int) -> str:
    return f"batch-{batch_id}"


def _summarize_feed_progress(feeds: DataFrame) -> DataFrame:
    is_complete = col("outcome") == COMPLETE
    return feeds.groupBy(DAY).agg(
        F.count("*").alias("feeds"),
        count_if(is_complete).alias("complete_feeds"),
        bool_and(is_complete).alias("published"),
        when(bool_and(is_complete), F.sum("record_count")).alias("record_count"),
    )
