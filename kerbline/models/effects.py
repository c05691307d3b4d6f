"""Additive regression on categorical features: a global mean plus per-group effects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit

from kerbline.sources.files import Location
from kerbline.sources.tables import Table


@dataclass(frozen=True)
class EffectsModel:
    """Predicts a ``label`` from ``terms``, each of which is a list of grouping columns.

    Terms are fitted sequentially to the residuals of earlier terms, so general terms should come
    before specific ones. An effect is its group's mean residual, shrunk towards zero by a
    pseudo-count of ``prior_rows``. Sparse groups therefore rely mostly on the general terms, and
    unseen groups entirely. Each term is stored as a table, so the model scales with the network.
    """

    location: Location
    terms: Sequence[Sequence[str]]
    prior_rows: float = 2.0

    def fit(self, df: DataFrame) -> None:
        """Fit and save the model. Scans ``df`` once per term."""
        self._overall().overwrite(df.agg(avg("label").alias("mean")))
        estimates = self._start(df)
        for term in self.terms:
            effect = expr(
                f"sum(label - estimate) / (count(*) + {self.prior_rows}D) AS effect"
            )
            effects = estimates.groupBy(*term).agg(effect)
            effects.write.parquet(self._path(term), mode="overwrite")
            estimates = self._add(estimates, term)

    def mean(self) -> float | None:
        """Return the mean training label, or None if the training set was empty."""
        return self._overall().read().first().mean

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add the saved model's ``estimate``, which is null only if the training set was empty."""
        estimates = self._start(df)
        for term in self.terms:
            estimates = self._add(estimates, term)
        return estimates

    def _start(self, df: DataFrame) -> DataFrame:
        return df.withColumn("estimate", lit(self.mean()).cast("double"))

    def _add(self, df: DataFrame, term: Sequence[str]) -> DataFrame:
        schema = df.select(*term).schema.add("effect", "double")
        effects = df.sparkSession.read.schema(schema).parquet(self._path(term))
        return (
            df.join(effects, list(term), "left")
            .withColumn("estimate", expr("estimate + coalesce(effect, 0)"))
            .drop("effect")
        )

    def _overall(self) -> Table:
        return Table(self.location / "overall", "mean DOUBLE")

    def _path(self, term: Sequence[str]) -> str:
        return (self.location / "-".join(term)).path
