"""The bronze, silver and gold layers of the brewery data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from layerlake import schemas
from layerlake.sources.layers import Layer

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LAYER_NAMES = (BRONZE, SILVER, GOLD)


def bronze_layer(spark: SparkSession, root: str) -> Layer:
    """Return the layer of raw records, partitioned by day only."""
    return Layer(spark, root, schemas.BRONZE_SCHEMA)


def silver_layer(spark: SparkSession, root: str) -> Layer:
    """Return the layer of cleaned records, partitioned by day, country and region."""
    return Layer(spark, root, schemas.SILVER_SCHEMA, schemas.LOCATION, gather=True)


def gold_layer(spark: SparkSession, root: str) -> Layer:
    """Return the layer of counts by type and location, partitioned by day only."""
    return Layer(spark, root, schemas.GOLD_SCHEMA, gather=True)


@dataclass(frozen=True)
class Lake:
    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def at(
        cls, spark: SparkSession, bronze_root: str, silver_root: str, gold_root: str
    ) -> "Lake":
        """Create a lake whose layers have separate roots, such as one bucket each."""
        return cls(
            bronze_layer(spark, bronze_root),
            silver_layer(spark, silver_root),
            gold_layer(spark, gold_root),
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lake":
        """Create a lake in the `bronze`, `silver` and `gold` subfolders of `root`."""
        return cls.at(spark, *[f"{root}/{name}" for name in LAYER_NAMES])

    @property
    def spark(self) -> SparkSession:
        return self.bronze.spark

    @property
    def layers(self) -> dict[str, Layer]:
        return {BRONZE: self.bronze, SILVER: self.silver, GOLD: self.gold}
