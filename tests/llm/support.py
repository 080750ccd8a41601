"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from layerlake.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key row nth copies size node label line kept score count rank name blob languages part".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InPandas", "InArrow"))
