"""CLI command handlers. Each returns job outcomes, a DataFrame to display or write, or None."""

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from layerlake import schemas
from layerlake.cli import options
from layerlake.cli.options import Option, mutually_exclusive, folder, option
from layerlake.operators.keys import require_valid_keys
from layerlake.plans import directory, maintenance, sketches
from layerlake.plans.backfill import apply_reloads
from layerlake.plans.bronze import extract
from layerlake.plans.catalog import (
    create_counts_temp_view,
    register_layer_temp_views,
    register_catalog_layer,
    sync_catalog,
)
from layerlake.plans.gold import count
from layerlake.plans.lake import (
    BRONZE,
    GOLD,
    SILVER,
    Lake,
    bronze_layer,
    gold_layer,
    silver_layer,
)
from layerlake.plans.mirror import LocationMirror
from layerlake.plans.outcomes import Outcome, RunLog
from layerlake.plans.reconcile import reconcile
from layerlake.plans.refresh import ResumableRefresh, publish, run_status
from layerlake.plans.screening import publish_with_anomaly_check
from layerlake.plans.silver import clean, clean_with_quarantine, quarantine_layer
from layerlake.plans.takeover import import_dated_folders
from layerlake.plans.versions import version_changes
from layerlake.queries.index import all_queries
from layerlake.session import create_local_df
from layerlake.sources.feeds import Crawler, Feed, ResponseLog
from layerlake.sources.http import HttpSource
from layerlake.streaming import layers, monitors, registers
from layerlake.streaming.arrivals import FileStreamSource

Result = list[Outcome] | DataFrame | None
Command = Callable[[SparkSession, Namespace], Result]

COMMANDS: dict[str, tuple[Command, tuple[Option, ...]]] = {}

_LAYERS = {BRONZE: bronze_layer, SILVER: silver_layer, GOLD: gold_layer}
_MONITORS = {
    "loads": monitors.check_arriving_loads,
    "fetches": monitors.watch_fetch_health,
    "counts": registers.track_current_counts,
    "listings": registers.track_listings,
}


def command(name: str, *command_options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, command_options)
        return handler

    return register


@command(
    "refresh",
    options.feed,
    *options.lake,
    options.log,
    options.dates,
    options.legacy,
    options.database,
    option(
        "--retry-delay",
        type=float,
        default=10,
        metavar="MINUTES",
        help="wait before retrying a layer",
    ),
)
def _refresh(spark: SparkSession, args: Namespace) -> Result:
    """Extract, clean and aggregate, with one retry per layer."""
    feed = _build_feed(spark, args)
    lake = _build_lake(spark, args)
    log = RunLog(spark, args.log)
    delay = timedelta(minutes=args.retry_delay)
    job = ResumableRefresh(
        feed,
        lake,
        log,
        retry_delay=delay,
        legacy=args.legacy,
        keep_new_fields=args.keep_new_fields,
    )
    return job.resume(args.dates) if args.resume else job.start(args.dates)


@command("extract", options.feed, options.bronze, options.dates)
def _extract(spark: SparkSession, args: Namespace) -> Result:
    """Ingest raw snapshots from a paginated API or a response log."""
    bronze = bronze_layer(spark, args.bronze)
    return extract(
        _build_feed(spark, args),
        bronze,
        args.dates,
        resume=args.resume,
        keep_new_fields=args.keep_new_fields,
    )


@command(
    "clean",
    options.bronze,
    options.silver,
    options.dates,
    mutually_exclusive(
        options.legacy,
        option(
            "--quarantine", metavar="PATH", help="set bad ids aside here; fail no day"
        ),
    ),
)
def _clean(spark: SparkSession, args: Namespace) -> Result:
    """Clean raw snapshots into the silver layer."""
    bronze = bronze_layer(spark, args.bronze)
    silver = silver_layer(spark, args.silver)
    if args.quarantine:
        return clean_with_quarantine(
            bronze, silver, quarantine_layer(spark, args.quarantine), args.dates
        )
    return clean(bronze, silver, args.dates, legacy=args.legacy)


@command("count", options.silver, options.gold, options.dates)
def _count(spark: SparkSession, args: Namespace) -> Result:
    """Aggregate cleaned snapshots into brewery counts in the gold layer."""
    return count(
        silver_layer(spark, args.silver), gold_layer(spark, args.gold), args.dates
    )


@command(
    "publish",
    *options.lake,
    options.database,
    options.dates,
    mutually_exclusive(
        options.legacy,
        option(
            "--screen", action="store_true", help="hold back days that look unusual"
        ),
    ),
)
def _publish(spark: SparkSession, args: Namespace) -> Result:
    """Clean and aggregate existing bronze snapshots."""
    if args.screen:
        return publish_with_anomaly_check(_build_lake(spark, args), args.dates)
    return publish(_build_lake(spark, args), args.dates, legacy=args.legacy)


@command(
    "backfill",
    folder("reloads", "Parquet table of re-extracts"),
    *options.lake,
    options.log,
    options.database,
)
def _backfill(spark: SparkSession, args: Namespace) -> Result:
    """Apply late-arriving re-extracts and reprocess the affected dates."""
    reloads_df = spark.read.schema(schemas.RELOAD_SCHEMA).parquet(args.reloads)
    return apply_reloads(reloads_df, _build_lake(spark, args), RunLog(spark, args.log))


@command(
    "import",
    folder("old", "root of the older lake's YYYY-MM-DD folders"),
    options.bronze,
)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Import a legacy lake's dated raw folders into the bronze layer."""
    import_dated_folders(args.old, bronze_layer(spark, args.bronze))


@command("versions", options.silver, options.output)
def _versions(spark: SparkSession, args: Namespace) -> Result:
    """Show the version history of each silver snapshot, with the changes per version."""
    return version_changes(silver_layer(spark, args.silver)).orderBy(
        schemas.DAY, "version"
    )


@command(
    "maintain",
    option("layer", choices=[BRONZE, SILVER]),
    folder("root", "root of the layer"),
    option(
        "--retention",
        type=int,
        required=True,
        metavar="DAYS",
        help="days to keep before the newest",
    ),
    option(
        "--target-mb",
        type=int,
        default=maintenance.TARGET_FILE_BYTES >> 20,
        help="size of merged files",
    ),
    options.database,
    options.output,
)
def _maintain(spark: SparkSession, args: Namespace) -> Result:
    """Expire old snapshots and compact small files."""
    layer = _LAYERS[args.layer](spark, args.root)
    layer = (
        register_catalog_layer(layer, args.database, args.layer)
        if args.database
        else layer
    )
    return maintenance.run_maintenance(layer, args.retention, args.target_mb << 20)


@command(
    "obsolete", option("layer", choices=_LAYERS), folder("root", "root of the layer")
)
def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List folders that no published snapshot references and that can be deleted."""
    for path in maintenance.find_obsolete_folders(
        _LAYERS[args.layer](spark, args.root)
    ):
        print(path)


@command("directory", options.bronze, folder("into", "root of the directory table"))
def _directory(spark: SparkSession, args: Namespace) -> None:
    """Merge new raw snapshots into the table of current breweries."""
    bronze = bronze_layer(spark, args.bronze)
    directory.merge_directory(
        bronze.read(), directory.directory_table(spark, args.into), bronze.days()
    )


@command("history", options.bronze, folder("into", "root of the history table"))
def _history(spark: SparkSession, args: Namespace) -> None:
    """Merge new raw snapshots into the brewery history table."""
    bronze = bronze_layer(spark, args.bronze)
    directory.merge_history(
        bronze.read(), directory.history_table(spark, args.into), bronze.days()
    )


@command("mirror", options.silver, folder("into", "root of the copy"), options.dates)
def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Sync a current-state mirror of the silver layer, rewriting only changed locations."""
    LocationMirror(spark, args.into).apply(
        silver_layer(spark, args.silver).read(args.dates), args.dates
    )


@command(
    "sketch",
    options.bronze,
    folder("into", "root of the sketches"),
    options.dates,
    options.output,
)
def _sketch(spark: SparkSession, args: Namespace) -> Result:
    """Write id sketches for the given dates and estimate cumulative distinct breweries per country."""
    layer = sketches.sketch_layer(spark, args.into)
    layer.write(
        sketches.build_daily_sketches(
            bronze_layer(spark, args.bronze).read(args.dates)
        ),
        args.dates,
    )
    return sketches.estimate_cumulative_distinct_ids(layer)


@command("follow-responses", options.stream, options.bronze, options.output)
def _follow_responses(spark: SparkSession, args: Namespace) -> Result:
    """Publish raw snapshots as their responses arrive."""
    return layers.ingest_responses(
        _build_arrival_source(spark, args), bronze_layer(spark, args.bronze), args.state
    )


@command("follow-days", options.stream, options.silver, options.gold, options.output)
def _follow_days(spark: SparkSession, args: Namespace) -> Result:
    """Refresh the silver and gold layers as raw files arrive."""
    silver = silver_layer(spark, args.silver)
    gold = gold_layer(spark, args.gold)
    return layers.refresh_arriving_days(
        _build_arrival_source(spark, args), silver, gold, args.state
    )


@command(
    "follow-rows",
    options.stream,
    folder("into", "root of the cleaned rows"),
    options.output,
)
def _follow_rows(spark: SparkSession, args: Namespace) -> Result:
    """Append cleaned rows as raw files arrive, without waiting for complete snapshots."""
    return layers.clean_arriving_rows(
        _build_arrival_source(spark, args), args.into, args.state
    )


@command("watch", option("subject", choices=_MONITORS), options.stream, options.output)
def _watch(spark: SparkSession, args: Namespace) -> Result:
    """Monitor a stream of re-extracts (loads), responses (fetches) or raw rows (counts, listings)."""
    return _MONITORS[args.subject](_build_arrival_source(spark, args), args.state)


@command("status", *options.lake, options.log, options.dates, options.output)
def _status(spark: SparkSession, args: Namespace) -> Result:
    """Show the processing status of each date in each layer."""
    return run_status(_build_lake(spark, args), RunLog(spark, args.log), args.dates)


@command("reconcile", *options.lake, options.output)
def _reconcile(spark: SparkSession, args: Namespace) -> Result:
    """Reconcile the bronze, silver and gold layers."""
    return reconcile(_build_lake(spark, args)).orderBy(schemas.DAY)


@command(
    "check-keys",
    option("table", help="path of any Parquet table"),
    option("--keys", nargs="+", default=["id"], help="the key columns"),
    option(
        "--by",
        nargs="+",
        default=[],
        help="columns within which the key must be unique",
    ),
)
def _check_keys(spark: SparkSession, args: Namespace) -> None:
    """Fail if a table has duplicate or null keys."""
    require_valid_keys(spark.read.parquet(args.table), args.keys, args.by)


@command(
    "catalog",
    *options.lake,
    option("--database", default="lake", help="database to hold the tables"),
)
def _catalog(spark: SparkSession, args: Namespace) -> None:
    """Create or update persistent views of the layers and counts in the session catalog."""
    sync_catalog(Lake.at(spark, args.bronze, args.silver, args.gold), args.database)


@command("sql", option("statement"), *options.lake, options.output)
def _sql(spark: SparkSession, args: Namespace) -> Result:
    """Run SQL over lake_bronze, lake_silver, lake_gold and the view brewery_counts."""
    create_counts_temp_view(
        spark,
        register_layer_temp_views(_build_lake(spark, args))[SILVER],
        "brewery_counts",
    )
    return spark.sql(args.statement)


@command(
    "query",
    option(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    ),
    folder("tables", "folder of input tables"),
    options.output,
)
def _query(spark: SparkSession, args: Namespace) -> Result:
    """Run a predefined query on a folder of input tables."""
    return all_queries()[args.name](spark, args.tables)


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = Lake.at(spark, args.bronze, args.silver, args.gold)
    return (
        sync_catalog(lake, args.database) if getattr(args, "database", None) else lake
    )


def _build_arrival_source(spark: SparkSession, args: Namespace) -> FileStreamSource:
    return FileStreamSource(spark, args.arrivals, args.max_files, args.interval)


def _build_feed(spark: SparkSession, args: Namespace) -> Feed:
    if args.responses:
        return ResponseLog(
            spark.read.schema(schemas.RESPONSE_SCHEMA).parquet(args.responses)
        )
    source = HttpSource(args.url, args.page_size, args.max_in_flight, args.timeout)
    feeds = [(day, feed_id) for day in args.dates for feed_id in args.feed_ids]
    feeds_df = create_local_df(
        spark, feeds, schemas.schema_of(schemas.DATE_SCHEMA, feed_id=LongType())
    )
    return Crawler(source, feeds_df, args.store, pages_per_commit=args.pages_per_commit)
