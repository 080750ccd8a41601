"""Layer maintenance: snapshot expiration and small-file compaction.

Both steps commit through the layer's journal, so an interruption never loses or duplicates rows.
Neither deletes files, since a reader may still be using them. `find_obsolete_folders` lists what a
storage lifecycle rule or an operator can remove afterwards.
"""

from datetime import date, timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, zeroifnull

from layerlake.operators.calendar import filter_by_dates, get_snapshot_dates
from layerlake.operators.joins import null_safe_join
from layerlake.operators.keys import check_keys
from layerlake.schemas import DAY
from layerlake.sources import files
from layerlake.sources.folders import repartition_for_write
from layerlake.sources.journal import EDITION, PATCH, in_force
from layerlake.sources.layers import ConcurrentWriteError, Layer
from layerlake.workspace import materialize

TARGET_FILE_BYTES = 128 << 20


def run_maintenance(
    layer: Layer, retention_days: int, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Expire snapshots, compact files, and return each partition's published row and file counts before and after."""
    keys = [DAY, *layer.folder_columns]
    before_df = materialize(layer.inventory(), "inventory")
    expired_days = expire_snapshots(layer, retention_days)
    compact(layer, target_file_bytes)
    after_df = layer.inventory().select(
        *keys, col("rows").alias("rows_after"), col("files").alias("files_after")
    )
    return null_safe_join(before_df, after_df, keys, "left").select(
        *keys,
        col(DAY).isin(expired_days).alias("expired"),
        col("rows").alias("rows_before"),
        zeroifnull("rows_after").alias("rows_after"),
        col("files").alias("files_before"),
        zeroifnull("files_after").alias("files_after"),
    )


def expire_snapshots(layer: Layer, retention_days: int) -> list[date]:
    """Withdraw and return the days more than `retention_days` before the latest, except the last with valid ids."""
    days = layer.days()
    expired_days = [
        day for day in days if day < days[-1] - timedelta(days=retention_days)
    ]
    if expired_days and not _get_valid_days(layer, days[len(expired_days) :]):
        expired_days = sorted(
            set(expired_days) - set(_get_valid_days(layer, expired_days)[-1:])
        )
    layer.withdraw(expired_days)
    return expired_days


def compact(layer: Layer, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite only the partitions that have too many files for their size."""
    keys = [DAY, *layer.folder_columns]
    editions = layer.editions()
    target_file_count = floor(col("bytes") / target_file_bytes) + 1
    # Compaction shrinks the data, so allow large partitions extra files to avoid compacting them repeatedly.
    fragmented = layer.inventory().filter(col("files") > 2 * target_file_count - 1)
    fragmented = materialize(
        fragmented.select(*keys, target_file_count.alias("files")), "fragmented-folders"
    )
    if days := get_snapshot_dates(fragmented):
        df = null_safe_join(
            filter_by_dates(layer.read_editions(editions), days).drop(EDITION),
            fragmented,
            keys,
            "left_semi",
        )
        patches = layer.stage(
            repartition_for_write(df, keys, fragmented.filter("files > 1")), days, PATCH
        )
        if layer.editions(days) != [
            edition for edition in editions if edition.day in days
        ]:
            raise ConcurrentWriteError(
                f"{layer.root} was written to during its compaction."
            )
        layer.publish(patches)


def find_obsolete_folders(layer: Layer) -> list[str]:
    """Return the folders no published day references: superseded or withdrawn editions and orphans of failed writes.

    These include earlier versions of a day, so retain them for as long as they are needed for auditing.
    """
    editions_by_day = layer.journal.editions()
    latest = {
        f"{DAY}={day}": editions[-1].number for day, editions in editions_by_day.items()
    }
    active_editions = list(chain.from_iterable(map(in_force, editions_by_day.values())))
    paths = files.glob_paths(layer.spark, layer.root, f"{DAY}=*/{EDITION}=*")
    obsolete = {
        f"{day}/{edition}"
        for day, edition in paths
        if int(files.parse_partition_value(edition)) < latest.get(day, 0)
    }
    obsolete -= {edition.folder for edition in active_editions}
    patched_days = {
        edition.day for edition in active_editions if edition.effect == PATCH
    }
    patched = [edition for edition in active_editions if edition.day in patched_days]
    superseded = {
        folder for edition in patched for folder in layer.folders([edition])
    } - set(layer.folders(patched))
    obsolete |= {"/".join([edition.folder, *names]) for edition, names in superseded}
    return [f"{layer.root}/{folder}" for folder in sorted(obsolete)]


def _get_valid_days(layer: Layer, days: list[date]) -> list[date]:
    return get_snapshot_dates(
        check_keys(layer.read(days), ["id"], [DAY]).filter("failure IS NULL")
    )
