"""Evaluation metrics for held-out predictions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide

from layerlake.workspace import materialize

logger = logging.getLogger(__name__)


def compute_accuracy(
    predictions_df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Return the counts of `labelled` rows and `correct` predictions, and the resulting `accuracy`."""
    correct_count = count_if(col(label_col) == col(prediction_col))
    return predictions_df.groupBy(*by).agg(
        count(label_col).alias("labelled"),
        correct_count.alias("correct"),
        try_divide(correct_count, count(label_col)).alias("accuracy"),
    )


def save_and_log_accuracy(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Materialize held-out predictions in the shared workspace, log their accuracy and return them."""
    materialized_df = materialize(predictions_df, prediction_col)
    metrics = compute_accuracy(materialized_df, label_col, prediction_col).first()
    logger.info(
        "%s: held-out accuracy %s on %d labelled rows",
        prediction_col,
        metrics["accuracy"],
        metrics["labelled"],
    )
    return materialized_df
