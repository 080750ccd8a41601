"""Register the stored layers and brewery counts as SQL tables and views."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date
from itertools import starmap
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from layerlake.plans.lake import SILVER, Lake
from layerlake.schemas import DAY
from layerlake.sources import files
from layerlake.sources.folders import DIGEST_PREFIX, text_column
from layerlake.sources.journal import EDITION, WITHDRAW, Edition, in_force
from layerlake.sources.layers import Layer

COUNTS_VIEW = "brewery_counts"

_PARTITIONS_PER_STATEMENT = 500

_COUNTS_QUERY = """
SELECT snapshot_date,
       brewery_type,
       nullif(country, '') AS country,
       nullif(region, '') AS region,
       count(id) AS brewery_count
FROM {table}
GROUP BY ALL
"""

# The broadcast side has one row per day and lets Spark prune the partitions of all other editions.
_PUBLISHED_ROWS_QUERY = f"""
SELECT /*+ BROADCAST(newest) */ {{columns}}
FROM {{files}}
LEFT SEMI JOIN (
    SELECT {DAY}, max({EDITION}) AS {EDITION}
    FROM {{journal}} AS journal
    GROUP BY {DAY}
    HAVING max_by(effect, journal.{EDITION}) != '{WITHDRAW}'
) AS newest USING ({DAY}, {EDITION})
WHERE {{condition}}
"""

_LAYER_INVENTORY_QUERY = """
SELECT '{layer}' AS layer, snapshot_date, count(*) AS row_count, count(DISTINCT country) AS countries
FROM {table}
GROUP BY snapshot_date
"""


@dataclass(frozen=True)
class CatalogLayer(Layer):
    """A layer that keeps the persistent view `database.name` in sync for all sessions sharing the catalog.

    The view joins two external tables: `<name>_files` lists the folders of each version of a day,
    and `<name>_journal` identifies the latest version. Publishing adds partitions to the first and
    then one to the second, so readers see each day change atomically and need no refresh. A version
    may contain several folders for one location; `written_as` distinguishes them.
    """

    database: str = field(kw_only=True)
    name: str = field(kw_only=True)

    def publish(self, editions: Sequence[Edition]) -> None:
        super().publish(editions)
        self.catch_up({edition.day for edition in editions})

    def catch_up(self, days: set[date] | None = None) -> None:
        """Register published partitions that are missing from the catalog, optionally limited to `days`."""
        registered = {
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self._table('_journal')}"
            ).collect()
        }
        unregistered = [
            editions
            for editions in self.journal.editions(days).values()
            if editions[-1].folder not in registered
        ]
        root, journal_root = (
            files.ensure_folder(self.spark, folder)
            for folder in (self.root, self.journal.root)
        )
        data_partitions, journal_partitions = [], []
        for editions in unregistered:
            version_spec = {
                DAY: str(editions[-1].day),
                EDITION: str(editions[-1].number),
            }
            journal_partitions.append(
                (version_spec, f"{journal_root}/{editions[-1].folder}")
            )
            for edition, names in self.folders(in_force(editions)):
                values = {
                    column: unquote(files.parse_partition_value(name))
                    for column, name in zip(self.folder_columns, names)
                }
                values["written_as"] = str(edition.number)
                data_partitions.append(
                    (version_spec | values, "/".join([root, edition.folder, *names]))
                )
        _add_partitions(self.spark, self._table("_files"), data_partitions)
        _add_partitions(self.spark, self._table("_journal"), journal_partitions)

    def define(self) -> None:
        """Create the two external tables and the view if they do not exist."""
        files_table = self._table("_files")
        journal_table = self._table("_journal")
        partition_cols = ", ".join([DAY, EDITION, *self.folder_columns, "written_as"])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {files_table} ({self.stored_schema.toDDL()}, written_as BIGINT) USING parquet "
            f"PARTITIONED BY ({partition_cols}) LOCATION {_quote_literal(files.ensure_folder(self.spark, self.root))}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {journal_table} (effect STRING, {DAY} DATE, {EDITION} BIGINT) USING text "
            f"PARTITIONED BY ({DAY}, {EDITION}) LOCATION {_quote_literal(files.ensure_folder(self.spark, self.journal.root))}"
        )
        value_exprs = {
            name: f"coalesce({text_column(name)}, {name})"
            for name in self.folder_columns
        }
        has_digest = (
            " OR ".join(
                f"startswith({name}, '{DIGEST_PREFIX}')" for name in value_exprs
            )
            or "false"
        )
        queries = [
            _PUBLISHED_ROWS_QUERY.format(
                files=files_table,
                journal=journal_table,
                columns=", ".join(columns),
                condition=condition,
            )
            for columns, condition in (
                (self.schema.names, f"({has_digest}) IS NOT TRUE"),
                (
                    [value_exprs.get(name, name) for name in self.schema.names],
                    has_digest,
                ),
            )
        ]
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._table()} AS {'UNION ALL'.join(queries)}"
        )

    def _table(self, suffix: str = "") -> str:
        return _quote_identifier(self.database, self.name + suffix)


def register_catalog_layer(layer: Layer, database: str, name: str) -> CatalogLayer:
    """Create or update the persistent view `database.name`. Writes to the returned layer keep it in sync."""
    layer_kwargs = {
        layer_field.name: getattr(layer, layer_field.name)
        for layer_field in fields(Layer)
    }
    catalog_layer = CatalogLayer(**layer_kwargs, database=database, name=name)
    catalog_layer.define()
    catalog_layer.catch_up()
    return catalog_layer


def register_silver_with_counts(silver: Layer, database: str) -> CatalogLayer:
    """Register a silver layer as `database.silver` and create the persistent view `database.brewery_counts` over it."""
    catalog_layer = register_catalog_layer(silver, database, SILVER)
    query = _COUNTS_QUERY.format(table=_quote_identifier(database, SILVER))
    silver.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {_quote_identifier(database, COUNTS_VIEW)} AS {query}"
    )
    return catalog_layer


def sync_catalog(lake: Lake, database: str) -> Lake:
    """Register `<database>.bronze`, `.silver`, `.gold` and `.brewery_counts`. Jobs on the returned lake keep them in sync."""
    create_database(lake.spark, database)
    other_layers = {
        name: register_catalog_layer(layer, database, name)
        for name, layer in lake.layers.items()
        if name != SILVER
    }
    return Lake(
        silver=register_silver_with_counts(lake.silver, database), **other_layers
    )


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}"
        + (f" LOCATION {_quote_literal(location)}" if location else "")
    )


def register_layer_temp_views(lake: Lake, prefix: str = "lake") -> dict[str, str]:
    """Register each layer as the temporary view `<prefix>_<layer>` and return the view names.

    No catalog is required, but the views reflect the data at call time. Call again after later writes.
    """
    view_names = {name: f"{prefix}_{name}" for name in lake.layers}
    for name, layer in lake.layers.items():
        layer.read().createOrReplaceTempView(_quote_identifier(view_names[name]))
    return view_names


def register_parquet_view(spark: SparkSession, path: str, name: str) -> None:
    """Register a temporary view over plain Parquet files. Each query relists the files, so it sees the latest data."""
    source = _quote_identifier("parquet", files.literal(path))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS SELECT * FROM {source}"
    )


def create_counts_temp_view(
    spark: SparkSession, cleaned_table: str, view_name: str
) -> DataFrame:
    """Create and return a temporary view of brewery counts over `cleaned_table`. Ids are not validated."""
    query = _COUNTS_QUERY.format(table=_quote_identifier(cleaned_table))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(view_name)} AS {query}"
    )
    return spark.table(_quote_identifier(view_name))


def layer_inventory(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Count the rows and distinct countries per day in each view from `register_layer_temp_views`."""
    queries = [
        _LAYER_INVENTORY_QUERY.format(layer=layer, table=_quote_identifier(table))
        for layer, table in tables.items()
    ]
    return spark.sql("UNION ALL".join(queries))


def _add_partitions(
    spark: SparkSession, table: str, partitions: Sequence[tuple[Mapping[str, str], str]]
) -> None:
    def build_clause(values: Mapping[str, str], location: str) -> str:
        partition_spec = ", ".join(
            f"{name} = {_quote_literal(value)}" for name, value in values.items()
        )
        return f"PARTITION ({partition_spec}) LOCATION {_quote_literal(location)}"

    for start in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
        clauses = starmap(
            build_clause, partitions[start : start + _PARTITIONS_PER_STATEMENT]
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _quote_literal(value: str) -> str:
    """Quote `value` as a SQL string literal. Braces are also escaped to prevent Spark variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
