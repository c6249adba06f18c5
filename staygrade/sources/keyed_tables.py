"""Merge-on-read tables with upserts by key, whose write cost scales with the size of the change."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from staygrade.sources import editions

# At this many layers the next upsert compacts the table, bounding the layers merged on read.
MAX_LAYERS = 32
_ROWS = "rows"
_LAYER = "_layer"
_REMOVED = "_removed"


def upsert(
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    removed: DataFrame | None = None,
    **details: Any,
) -> None:
    """Upsert ``changes``, which must have one row per key, and delete the ``removed`` keys.

    The rows are published as a new edition layered over the earlier ones, with ``details`` in its
    manifest. The operation is atomic and idempotent.
    """
    spark = changes.sparkSession
    previous = editions.find_latest(spark, path)
    layer_number = previous.details["number"] + 1 if previous else 0
    layers = previous.details["layers"] if previous else []
    layer_df = changes.withColumn(_REMOVED, lit(False))
    if removed is not None:
        tombstones_df = removed.select(*keys, lit(True).alias(_REMOVED))
        layer_df = layer_df.unionByName(tombstones_df, allowMissingColumns=True)
    layer_df = layer_df.withColumn(_LAYER, lit(layer_number))
    if len(layers) >= MAX_LAYERS:
        layer_df = _get_latest_records(
            _read_all_versions(previous, path).unionByName(layer_df), keys
        )
        layers = []
    with editions.publish(
        spark, path, number=layer_number, keys=list(keys), **details
    ) as edition:
        edition.write(_ROWS, layer_df)
        edition.details["layers"] = [*layers, edition.name]


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest row for each key, excluding deleted keys."""
    latest = editions.require_latest(spark, path)
    df = _read_all_versions(latest, path)
    if len(latest.details["layers"]) > 1:
        df = _get_latest_records(df, latest.details["keys"])
    return df.filter(~col(_REMOVED)).drop(_LAYER, _REMOVED)


def _read_all_versions(edition: editions.Edition, path: str) -> DataFrame:
    layer_paths = [f"{path}/{layer}/{_ROWS}" for layer in edition.details["layers"]]
    return edition.spark.read.schema(edition.schema(_ROWS)).parquet(*layer_paths)


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A key has at most one row per layer, so no window partition exceeds MAX_LAYERS + 1 rows.
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc(_LAYER)))
    return (
        rows.withColumn("_age", recency_rank)
        .filter(f"_age = 1 AND NOT {_REMOVED}")
        .drop("_age")
    )
