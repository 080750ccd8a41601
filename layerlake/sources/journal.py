"""Commit log that tracks the published writes of a date-partitioned table."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from layerlake.schemas import DAY
from layerlake.sources import files

EDITION = "edition"

# Operations an edition can apply to its date partition: overwrite all rows, append rows,
# overwrite only the subpartitions it has rows for, or unpublish the date.
REPLACE = "replace"
APPEND = "append"
PATCH = "patch"
WITHDRAW = "withdraw"


@dataclass(frozen=True, order=True)
class Edition:
    """A versioned write to one date partition. `number` increases with each write; `origin` identifies its source."""

    day: date
    number: int
    effect: str
    origin: str = ""

    @property
    def folder(self) -> str:
        return f"{DAY}={self.day}/{EDITION}={self.number}"


@dataclass(frozen=True)
class Journal:
    """A commit log with one marker file per edition, since file creation is atomic on every storage system."""

    spark: SparkSession
    root: str

    def editions(self, days: Iterable[date] | None = None) -> dict[date, list[Edition]]:
        """Return the editions for each of the given dates (all dates by default), oldest first."""
        date_glob = "*" if days is None else "{" + ",".join(map(str, days)) + "}"
        editions_by_day = defaultdict(list)
        for day, edition_dir, file_name in files.glob_paths(
            self.spark, self.root, f"{DAY}={date_glob}/{EDITION}=*/[a-z]*"
        ):
            day, (effect, _, origin) = date.fromisoformat(
                files.parse_partition_value(day)
            ), file_name.partition("-")
            editions_by_day[day].append(
                Edition(
                    day,
                    int(files.parse_partition_value(edition_dir)),
                    effect,
                    unquote(origin),
                )
            )
        return {day: sorted(editions_by_day[day]) for day in sorted(editions_by_day)}

    def record(self, editions: Iterable[Edition]) -> None:
        def write_commit_marker(edition: Edition) -> None:
            file_name = f"{edition.effect}-{quote(edition.origin, safe='')}"
            files.write_text(
                self.spark, f"{self.root}/{edition.folder}/{file_name}", edition.effect
            )

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(write_commit_marker, editions))


def in_force(editions: Sequence[Edition]) -> list[Edition]:
    """Return the editions in a date's current snapshot, given all of its editions sorted oldest first."""
    last_reset_index = max(
        (
            i
            for i, edition in enumerate(editions)
            if edition.effect in (REPLACE, WITHDRAW)
        ),
        default=0,
    )
    return [
        edition for edition in editions[last_reset_index:] if edition.effect != WITHDRAW
    ]
