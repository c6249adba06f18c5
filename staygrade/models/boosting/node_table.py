"""Store trees as a DataFrame with one row per node. All conversions are vectorized."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, length, row_number

from staygrade.models.boosting.trees import Tree

TOP_FEATURES = 15
# ``path`` encodes a node's position: 1 for the root, then 0 per left branch and 1 per right branch.
# The children are nodes ``left`` and ``left + 1``. Leaves have a ``value`` and null split columns.
NODE_SCHEMA = """
    round_no int, node int, path string, n_rows long, feature string, threshold double, left int,
    value double"""


def trees_to_node_table(
    spark: SparkSession,
    trees: Sequence[Tree],
    features: Sequence[str],
    first_round: int = 0,
) -> DataFrame:
    """Convert one or more trees from consecutive boosting rounds to a node table."""
    columns = zip(*(vars(tree).values() for tree in trees))
    left, feature, threshold, n_rows, value = map(np.concatenate, columns)
    sizes = [len(tree.left) for tree in trees]
    roots = np.cumsum(sizes) - sizes
    is_leaf = left == 0
    offsets = np.repeat(roots, sizes)
    table = {
        "round_no": np.repeat(first_round + np.arange(len(trees)), sizes),
        "node": np.arange(len(left)) - offsets,
        "path": _build_node_paths(roots, np.where(is_leaf, 0, left + offsets)),
        "n_rows": n_rows,
        "feature": pa.array(features).take(pa.array(feature, mask=is_leaf)),
        "threshold": pa.array(threshold, mask=is_leaf),
        "left": pa.array(left, mask=is_leaf),
        "value": value,
    }
    return spark.createDataFrame(pa.table(table), NODE_SCHEMA).coalesce(1)


def collect_trees(nodes: DataFrame, features: Sequence[str]) -> list[Tree]:
    """Collect trees to the driver in round order. The caller must check that they fit in memory."""
    table = (
        nodes.drop("path")
        .toArrow()
        .sort_by([("round_no", "ascending"), ("node", "ascending")])
    )
    feature = pc.index_in(table["feature"], pa.array(features)).cast(pa.int64())
    columns = (
        table["left"],
        feature,
        table["threshold"],
        table["n_rows"],
        table["value"],
    )
    roots = np.flatnonzero(table["node"].to_numpy() == 0)
    return list(
        map(
            Tree, *(np.split(col.fill_null(0).to_numpy(), roots[1:]) for col in columns)
        )
    )


def top_features(
    nodes: DataFrame, by: Sequence[str] = (), k: int = TOP_FEATURES
) -> DataFrame:
    """Return each model's top ``k`` features by split count, breaking ties by name.

    The ``by`` columns identify the model. The other output columns are ``rank``, ``feature``,
    ``n_splits`` and the model's ``total_splits``.
    """
    split_nodes = nodes.filter("feature IS NOT NULL")
    split_counts = split_nodes.groupBy(*by, "feature").agg(count("*").alias("n_splits"))
    # Each window partition holds only one row per feature of a model.
    model_window = Window.partitionBy(*by)
    rank = (
        row_number()
        .over(model_window.orderBy(desc("n_splits"), "feature"))
        .alias("rank")
    )
    total = F.sum("n_splits").over(model_window).alias("total_splits")
    return split_counts.select(*by, rank, "feature", "n_splits", total).filter(
        F.col("rank") <= k
    )


def tree_shapes(nodes: DataFrame) -> DataFrame:
    """Compute ``n_leaves``, ``depth`` and the ``smallest_leaf`` row count per ``round_no``."""
    return (
        nodes.filter("feature IS NULL")
        .groupBy("round_no")
        .agg(
            count("*").alias("n_leaves"),
            (F.max(length("path")) - 1).alias("depth"),
            F.min("n_rows").alias("smallest_leaf"),
        )
    )


def _build_node_paths(roots: np.ndarray, left: np.ndarray) -> pa.Array:
    level, paths = roots, pa.repeat("1", len(roots))
    nodes_by_level, paths_by_level = [], []
    while len(level):
        nodes_by_level.append(level)
        paths_by_level.append(paths)
        is_internal = left[level] > 0
        left_children, paths = left[level[is_internal]], paths.filter(is_internal)
        level = np.concatenate([left_children, left_children + 1])
        paths = pa.concat_arrays(
            [pc.binary_join_element_wise(paths, side, "") for side in "01"]
        )
    return pa.concat_arrays(paths_by_level).take(
        np.argsort(np.concatenate(nodes_by_level))
    )
