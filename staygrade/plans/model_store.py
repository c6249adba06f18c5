"""Save and load a regressor together with the preprocessing required for scoring."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from staygrade.listings import RATING, REQUIRED_COLUMNS
from staygrade.models.boosting import BoostedModel
from staygrade.models.linear import LinearModel
from staygrade.models.scaler import Scaler
from staygrade.operators.projections import require_columns
from staygrade.plans.featurizer import Featurizer
from staygrade.sources import editions, filesystem
from staygrade.sources.datasets import SplitData

log = logging.getLogger(__name__)

_MODEL_FILE = "model.json"
# The table that holds the trees of a boosted model.
NODES_TABLE = "nodes"


@dataclass(frozen=True)
class RatingModel:
    regressor: LinearModel | BoostedModel
    featurizer: Featurizer | None = None
    # For trees that were fitted on standardized features. A linear model holds its own scaler.
    scaler: Scaler | None = None

    @classmethod
    def trained_on(
        cls,
        data: SplitData,
        regressor: LinearModel | BoostedModel,
        scaler: Scaler | None = None,
    ) -> Self:
        """Bundle a regressor with the featurizer of its training data, if available."""
        featurizer = Featurizer.from_json(data.featurizer) if data.featurizer else None
        return cls(regressor, featurizer, scaler)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``y_pred`` to a feature table. With a ``scaler``, the output features are scaled."""
        return self.regressor.predict(
            self.scaler.transform(features_df) if self.scaler else features_df
        )

    def score_raw(self, raw: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score raw listings and return ``y_pred`` with the ``keep`` columns unchanged.

        The input does not need a rating column.
        """
        require_columns(raw.columns, keep, "the table to score")
        features_df = self.featurize(raw.withColumn("_kept", struct(*keep)), ["_kept"])
        return self.predict(features_df).select("_kept.*", "y_pred")

    def featurize(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Transform raw listings into model features, passing through the ``keep`` columns.

        A missing feature is an error unless it was also missing for a city during training. In
        that case it defaults to 0, as it did for that city, and a warning is logged.
        """
        if self.featurizer is None:
            raise ValueError(
                "this model was saved without its cleaning and can only score features"
            )
        required_columns = [name for name in REQUIRED_COLUMNS if name != RATING]
        require_columns(raw.columns, ["city", *required_columns], "the table to score")
        features_df = self.featurizer.transform(raw, keep)
        if missing_features := self.absent_features(raw):
            log.warning(
                "the table to score lacks %s, which count as 0",
                ", ".join(missing_features),
            )
            features_df = features_df.withColumns(
                dict.fromkeys(missing_features, lit(0.0))
            )
        return features_df

    def absent_features(self, raw: DataFrame) -> list[str]:
        """Return the optional features missing from ``raw``, which ``featurize`` sets to 0."""
        missing_columns = set(self.featurizer.optional).difference(raw.columns)
        return [name for name in self.regressor.features if name in missing_columns]

    def save(self, spark: SparkSession, path: str, **details: Any) -> None:
        """Publish the model, replacing any previous one, with ``details`` in its manifest."""
        with editions.publish(spark, path, **details) as edition:
            self.add_to(edition)

    def add_to(self, edition: editions.Edition) -> None:
        if is_boosted := isinstance(self.regressor, BoostedModel):
            edition.write(NODES_TABLE, self.regressor.nodes)
        payload = {
            "kind": "boosted" if is_boosted else "linear",
            "regressor": self.regressor.to_json(),
            "featurizer": self.featurizer and self.featurizer.to_json(),
            "scaler": self.scaler and asdict(self.scaler),
        }
        filesystem.write_json(edition.spark, edition.path(_MODEL_FILE), payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_edition(editions.require_latest(spark, path))

    @classmethod
    def from_edition(cls, edition: editions.Edition) -> Self:
        payload = filesystem.read_json(edition.spark, edition.path(_MODEL_FILE))
        if payload["kind"] == "boosted":
            regressor = BoostedModel.from_json(
                payload["regressor"], edition.read(NODES_TABLE)
            )
        else:
            regressor = LinearModel.from_json(payload["regressor"])
        return cls(
            regressor,
            payload["featurizer"] and Featurizer.from_json(payload["featurizer"]),
            payload["scaler"] and Scaler(**payload["scaler"]),
        )
