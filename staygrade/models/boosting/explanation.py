"""Attribute a boosted model's predictions to the split features along their decision paths."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_repeat, col, lit

from staygrade.models.boosting.model import BoostedModel, to_feature_matrix
from staygrade.models.boosting.node_table import trees_to_node_table
from staygrade.models.boosting.trees import Tree
from staygrade.operators.projections import union_all
from staygrade.sources.scratch import materialize


def with_node_means(model: BoostedModel, train_df: DataFrame) -> BoostedModel:
    """Return the model with each node's value set to the tree's mean output for rows reaching it.

    ``train_df`` must contain the model's training rows. All rows count, regardless of subsampling.
    """
    features_df = train_df.select(model.feature_struct(train_df).alias("features"))
    node_tables = []
    for first_tree_idx, trees in model.parts():
        updated_trees = list(
            map(_set_node_means, trees, _count_rows_by_leaf(features_df, trees))
        )
        node_tables.append(
            materialize(
                trees_to_node_table(
                    train_df.sparkSession, updated_trees, model.features, first_tree_idx
                )
            )
        )
    return replace(model, nodes=union_all(node_tables))


def explain(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Add ``y_pred`` and its additive breakdown into ``base`` and per-feature ``contributions``.

    ``model`` must come from ``with_node_means``. Each change in value from a node to its child is
    attributed to the node's split feature, so ``base`` is the mean prediction on the training data.
    """
    n_features = len(model.features)

    # Accumulate each row's contributions followed by its prediction, so trees are fetched once.
    def add_contributions(
        trees: list[Tree], columns: np.ndarray, acc: pa.Array
    ) -> pa.Array:
        sums = np.array(acc.flatten()).reshape(-1, n_features + 1)
        for tree in trees:
            leaves = np.zeros(len(sums), np.intp)
            for rows, node, child in tree.descend(columns):
                sums[rows, tree.feature[node]] += tree.value[child] - tree.value[node]
                leaves[rows] = child
            sums[:, n_features] += tree.value[leaves]
        offsets = np.arange(0, sums.size + 1, n_features + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    (root_value_sum,) = model.nodes.filter("node = 0").agg(F.sum("value")).first()
    initial_sums = array_append(array_repeat(lit(0.0), n_features), lit(model.base))
    scored_df = model.add_trees(
        df.withColumn("_sums", initial_sums.cast("array<double>")),
        "_sums",
        add_contributions,
    )
    output_columns = {
        "y_pred": col("_sums")[n_features],
        "base": lit(model.base + root_value_sum),
        "contributions": F.slice("_sums", 1, n_features),
    }
    return scored_df.withColumns(output_columns).drop("_sums")


def _count_rows_by_leaf(features_df: DataFrame, trees: list[Tree]) -> list[np.ndarray]:
    """Count the rows in each leaf, returning one array per tree indexed by node."""
    tree_offsets = np.cumsum([0, *(len(tree.left) for tree in trees)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tree_offsets[-1], np.int64)
        for batch in batches:
            columns = to_feature_matrix(batch[0])
            for offset, tree in zip(tree_offsets, trees):
                np.add.at(counts, offset + tree.leaves(columns), 1)
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    counts_df = (
        features_df.mapInArrow(count_partition, "node long, rows long")
        .groupBy("node")
        .sum("rows")
    )
    nodes, row_counts = (values.to_numpy() for values in counts_df.toArrow().columns)
    counts = np.zeros(tree_offsets[-1], np.int64)
    counts[nodes] = row_counts
    return np.split(counts, tree_offsets[1:-1])


def _set_node_means(tree: Tree, counts: np.ndarray) -> Tree:
    sums = counts * tree.value
    for level in reversed(list(tree.levels())):
        parents = level[tree.left[level] > 0]
        left = tree.left[parents]
        counts[parents], sums[parents] = (
            counts[left] + counts[left + 1],
            sums[left] + sums[left + 1],
        )
    means = sums / np.maximum(counts, 1)
    return replace(tree, n_rows=counts, value=np.where(tree.left, means, tree.value))
