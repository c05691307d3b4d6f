"""Model evaluation metrics on held-out days."""

import logging

from pyspark.sql import DataFrame

from kerbline.sources.files import Location

log = logging.getLogger(__name__)


def record_scores(
    predictions: DataFrame, model_location: Location, **metrics: str
) -> None:
    """Compute backtest metrics from named SQL aggregates, save them with the model and log them."""
    aggregates = (f"{metric_sql} AS {name}" for name, metric_sql in metrics.items())
    scores = predictions.selectExpr("count(*) AS rows", *aggregates)
    scores.write.parquet((model_location / "scores").path, mode="overwrite")
    log.info("backtest of %s: %s", model_location.path, load_scores(model_location))


def load_scores(model_location: Location) -> dict[str, float | None]:
    """Load a saved model's metrics, including the number of ``rows`` evaluated."""
    return (
        model_location.spark.read.parquet((model_location / "scores").path)
        .first()
        .asDict()
    )
