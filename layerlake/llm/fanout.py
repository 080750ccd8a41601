"""Replicate rows an arbitrary number of times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_MAX_EXPLODE_SIZE = 1 << 14


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row `num_copies` times, with a zero-based copy index in `index_col`.

    `num_copies` must be positive. Exploding in two stages avoids large arrays, even for billions of copies.
    """
    batch_start = col(index_col)
    batches = df.withColumn(
        index_col, explode(sequence(lit(0), num_copies - 1, lit(_MAX_EXPLODE_SIZE)))
    )
    return batches.withColumn(
        index_col,
        explode(
            sequence(
                batch_start, least(batch_start + _MAX_EXPLODE_SIZE, num_copies) - 1
            )
        ),
    )
