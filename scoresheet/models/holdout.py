"""Time-based train/test splitting and holdout evaluation shared by the prediction jobs."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoresheet.sources.storage import materialize_with_metrics, write_table
from scoresheet.sources.tables import create_local_table

log = logging.getLogger(__name__)

TRAIN_BEFORE = datetime(2024, 3, 1, tzinfo=timezone.utc)


class Predictions(NamedTuple):
    """A model's predictions and its evaluation metrics on the held-out games."""

    rows: DataFrame
    metrics: dict[str, float | None]


def starts_before(cutoff: datetime) -> Column:
    """Return whether a game started before ``cutoff``, or null if its start time is unknown."""
    return F.col("started_at") < F.lit(cutoff)


def evaluate(model_path: str, predictions: DataFrame, **metrics: Column) -> Predictions:
    """Materialize ``predictions`` and write their ``metrics`` to ``<model_path>_metrics``."""
    predictions, metric_values = materialize_with_metrics(predictions, **metrics)
    log.info("%s on held-out games: %s", model_path, metric_values)
    metrics_df = create_local_table(
        predictions.sparkSession, metric_values.items(), "metric string, value double"
    )
    write_table(metrics_df.coalesce(1), f"{model_path}_metrics")
    return Predictions(predictions, metric_values)
