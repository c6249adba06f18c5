"""Gradient-boosted tree model backed by a node table, with batch and streaming inference."""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from staygrade.functions.columns import quoted
from staygrade.models.boosting.node_table import collect_trees
from staygrade.models.boosting.trees import BoostingParams, Tree
from staygrade.operators.projections import require_columns
from staygrade.session import MAX_MODEL_BYTES
from staygrade.sources.scratch import materialize

# Maps (trees, a batch's feature matrix, its accumulated values) to the updated values.
TreeAccumulator = Callable[[list[Tree], np.ndarray, pa.Array], pa.Array]


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """A fitted tree ensemble with the node count and RMSE of each boosting round.

    A prediction is the mean training label plus the sum of the tree outputs. ``nodes`` follows
    ``node_table.NODE_SCHEMA`` and can be arbitrarily large, as it is loaded in bounded chunks.
    """

    params: BoostingParams
    features: list[str]
    base: float
    tree_sizes: list[int]
    train_rmse: list[float]
    val_rmse: list[float]
    nodes: DataFrame

    @property
    def best_iteration(self) -> int:
        """The earliest round with the lowest validation RMSE, or the last without validation."""
        return (
            int(np.argmin(self.val_rmse)) if self.val_rmse else len(self.tree_sizes) - 1
        )

    def at_best_round(self) -> Self:
        """Return a copy of the model truncated after ``best_iteration``."""
        end = self.best_iteration + 1
        per_round_fields = ("tree_sizes", "train_rmse", "val_rmse")
        truncated = {name: getattr(self, name)[:end] for name in per_round_fields}
        return replace(
            self, **truncated, nodes=self.nodes.filter(col("round_no") < end)
        )

    def parts(self) -> Iterator[tuple[int, list[Tree]]]:
        """Yield ``(first_round, trees)`` chunks that fit in the session's ``MAX_MODEL_BYTES``."""
        spark, first = self.nodes.sparkSession, 0
        starts = np.cumsum([0, *self.tree_sizes]) * Tree.NODE_BYTES
        while first < len(self.tree_sizes):
            last = (
                int(
                    starts.searchsorted(
                        starts[first] + MAX_MODEL_BYTES.of(spark), "right"
                    )
                )
                - 2
            )
            if last < first:
                raise MAX_MODEL_BYTES.exceeded(spark, f"the tree of round {first}")
            chunk_nodes = self.nodes.filter(col("round_no").between(first, last))
            yield first, collect_trees(chunk_nodes, self.features)
            first = last + 1

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``y_pred`` column using all trees. Features are matched by name."""

        def add_tree_outputs(
            trees: list[Tree], matrix: np.ndarray, acc: pa.Array
        ) -> pa.Array:
            outputs = (tree.value[tree.leaves(matrix)] for tree in trees)
            return pa.array(sum(outputs, acc.to_numpy()))

        return self.add_trees(
            df.withColumn("y_pred", lit(self.base)), "y_pred", add_tree_outputs
        )

    def add_trees(
        self, df: DataFrame, col_name: str, accumulate: TreeAccumulator
    ) -> DataFrame:
        """Update ``col_name`` by applying ``accumulate`` to each chunk of trees from ``parts``.

        Spark broadcasts each chunk with its UDF. Rows are materialized between chunks so that no
        task holds more than one. Streaming therefore requires a model that fits in a single chunk.
        """

        def apply_trees(trees: list[Tree]) -> Column:
            @arrow_udf(df.schema[col_name].dataType)
            def accumulate_batch(features: pa.Array, acc: pa.Array) -> pa.Array:
                return accumulate(trees, to_feature_matrix(features), acc)

            return accumulate_batch(self.feature_struct(df), col_name)

        for first_round, trees in self.parts():
            if first_round and df.isStreaming:
                raise MAX_MODEL_BYTES.exceeded(df.sparkSession, "the model of a stream")
            df = (materialize(df) if first_round else df).withColumn(
                col_name, apply_trees(trees)
            )
        return df

    def feature_struct(self, df: DataFrame) -> Column:
        """Build a struct of the features in model order, as input to ``to_feature_matrix``."""
        require_columns(df.columns, self.features, "the table to score")
        casts_sql = ", ".join(
            f"CAST({quoted(name)} AS DOUBLE)" for name in self.features
        )
        return expr(f"struct({casts_sql})")

    def to_json(self) -> dict:
        """Serialize every field except ``nodes``, which is saved separately as a table."""
        metadata = {
            name: value for name, value in vars(self).items() if name != "nodes"
        }
        return metadata | {"params": asdict(self.params)}

    @classmethod
    def from_json(cls, data: dict, nodes: DataFrame) -> Self:
        return cls(**data | {"params": BoostingParams(**data["params"])}, nodes=nodes)


def to_feature_matrix(features: pa.StructArray) -> np.ndarray:
    """Convert a batch of ``feature_struct`` values to an ``(n_features, n_rows)`` matrix."""
    return np.array(
        [field.to_numpy(zero_copy_only=False) for field in features.flatten()]
    )
