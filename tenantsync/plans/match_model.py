"""Training, persistence and inference for the physician matching model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync.functions.text import is_valid_npi
from tenantsync.operators import matching
from tenantsync.runtime import collect_control_rows, create_control_df, run_concurrently
from tenantsync.warehouse import StoredTable, Warehouse


@dataclass(frozen=True)
class MatchModel:
    """A persisted model: a name-based blocking ``index``, which grows with the data, and a few feature ``weights``."""

    index: StoredTable
    weights: StoredTable

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> MatchModel:
        return cls(
            warehouse.derived("physician_match_index"),
            warehouse.derived("physician_match_weights"),
        )

    def train(self, physicians_df: DataFrame) -> None:
        """Train on the records with a valid NPI, treating records with the same NPI as the same person."""
        spark = physicians_df.sparkSession
        labeled_df = physicians_df.filter(is_valid_npi(F.col("npi")))

        def fit_and_save() -> None:
            weights = list(matching.fit_weights(labeled_df).items())
            self.weights.overwrite(
                create_control_df(spark, weights, "feature string, weight double")
            )

        run_concurrently(
            spark,
            [
                fit_and_save,
                lambda: self.index.overwrite(matching.build_blocking_index(labeled_df)),
            ],
        )

    def suggest(self, physicians_df: DataFrame) -> DataFrame:
        """Return a ``suggested_npi`` and ``score`` for each record, ignoring its existing NPI."""
        weights = dict(collect_control_rows(self.weights.read(), "model weights"))
        return matching.suggest_npis(
            physicians_df.drop("npi"), self.index.read(), weights
        )
