"""Mine triplets for contrastive training: rows of another label that score just below a positive.

The search is exact. Rows are partitioned into tiles and anchors into blocks, both of bounded size
and by id hash, so a frequent label or vector causes no skew. Each (tile, block) pair is a task that
runs a ``vertical_scan``, and only each tile's top-k rows are merged. Blocks are processed in
sequential waves, so that no shuffle holds more than a few copies of a large table.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from staygrade.functions.columns import column
from staygrade.llm.vectors import as_matrix, is_valid_vector, quantize
from staygrade.llm.vertical_scan import VectorTile, score_type
from staygrade.operators.projections import union_all
from staygrade.sources.scratch import materialize

# Approximate maximum number of vector entries in a tile of rows or a block of anchors.
TILE_ENTRIES = 1 << 21
_FEWEST_TILES, _BLOCKS_PER_WAVE = 4, 2
_HIT_COLUMNS = ("anchor_id", "window", "id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative scores between ``least_percent`` and ``most_percent`` of its positive's score: high
    enough to be hard, and low enough not to be a mislabelled match. Each entry x is quantized to
    floor(scale * x), which makes scores integers and ties exact.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("the counts and the scale must be at least 1")
        if self.least_percent > self.most_percent:
            raise ValueError("the least percentage cannot exceed the most")


class _SearchGrid(NamedTuple):
    """Vector dimension and search partitioning. A cell is one (tile, block) pair within a wave."""

    width: int
    tiles: int
    blocks: int
    waves: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id`` and both scores.

    A score is the inner product with the anchor; rows rank by descending score, then ascending id.
    Positives are the top other rows with the anchor's label, and negatives the top rows with other
    labels within a positive's score window. A positive with no negatives is omitted, which with
    the default percentages includes every one that scores below 0.

    Rows with a null id, label or vector, or with a null or non-finite entry, are excluded. Rows are
    deduplicated by id, keeping the greatest label (as a string) and vector. Short and empty vectors
    are zero-padded. Extra columns are ignored, and empty input gives an empty result. Entries large
    enough that scores may overflow 64 bits raise an error.
    """
    valid_rows = embeddings.filter(is_valid_vector(column(vector_col))).select(
        column(id_col).cast("long").alias("id"),
        column(label_col).cast("string").alias("label"),
        quantize(column(vector_col), config.scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    rows = materialize(_deduplicate_by_id(valid_rows.dropna(subset=["id", "label"])))
    grid = _choose_grid(rows, tile_entries)
    anchors = rows.filter("is_anchor").select(
        *(col(name).alias(f"anchor_{name}") for name in ("id", "label", "vector"))
    )
    wave = pmod(F.hash("anchor_id"), grid.waves)
    return union_all(
        materialize(_mine_triplets(rows, anchors.filter(wave == wave_id), grid, config))
        for wave_id in range(grid.waves)
    )


def _mine_triplets(
    rows: DataFrame, anchors: DataFrame, grid: _SearchGrid, config: MiningConfig
) -> DataFrame:
    """Search for each anchor's positives, then for negatives in each positive's score window."""
    unbounded_windows = array(array(lit(-(2**63)), lit(2**63 - 1)))
    queries = anchors.withColumn("windows", unbounded_windows)
    positives = materialize(
        _search_top_k(rows, queries, grid, config.positives, same_label=True)
    )

    score = col("score").cast("decimal(20)")
    bounds = ceil(score * config.least_percent / 100), floor(
        score * config.most_percent / 100
    )
    ranked_window = struct("rank", array(*bounds).cast("array<long>").alias("bounds"))
    windows = positives.groupBy("anchor_id").agg(
        sort_array(collect_list(ranked_window))["bounds"].alias("windows")
    )
    queries = anchors.join(windows.hint("merge"), "anchor_id")
    negatives = _search_top_k(rows, queries, grid, config.negatives, same_label=False)

    positives_by_window = positives.selectExpr(
        "anchor_id",
        "rank - 1 AS window",
        "id AS positive_id",
        "score AS positive_score",
    )
    return negatives.join(
        positives_by_window.hint("merge"), ["anchor_id", "window"]
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    max_row = F.max(struct("label", "vector", "is_anchor")).alias("row")
    return rows.groupBy("id").agg(max_row).select("id", "row.*")


def _choose_grid(rows: DataFrame, tile_entries: int) -> _SearchGrid:
    """Choose the fewest tiles allowed (large ones prune best) and enough blocks for all cores."""
    stats = rows.agg(count("*"), count_if("is_anchor"), F.max(size("vector")))
    n_rows, n_anchors, width = stats.first()
    width = width or 1
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(math.ceil(n_rows * width / tile_entries), _FEWEST_TILES)
    required_blocks = max(math.ceil(n_anchors * width / tile_entries), 1)
    n_blocks = max(
        min(required_blocks, _BLOCKS_PER_WAVE), min(n_cores // n_tiles, n_anchors)
    )
    return _SearchGrid(width, n_tiles, n_blocks, math.ceil(required_blocks / n_blocks))


def _search_top_k(
    rows: DataFrame, queries: DataFrame, grid: _SearchGrid, k: int, *, same_label: bool
) -> DataFrame:
    """Return ``id``, ``score`` and ``rank`` of the top k rows per anchor and score window."""

    def scan(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        hits = []
        if candidates.num_rows and anchors.num_rows:
            hits = _scan_cell(
                candidates.sort_by("id"), anchors, grid.width, k, same_label
            )
        return pa.table(list(np.array(hits, np.int64).reshape(-1, 4).T), _HIT_COLUMNS)

    n_cells = grid.tiles * grid.blocks
    first_cell = pmod(xxhash64("id"), grid.tiles) * grid.blocks
    row_cells = sequence(first_cell, first_cell + (grid.blocks - 1))
    block = pmod(xxhash64("anchor_id"), grid.blocks)
    anchor_cells = sequence(block, lit(n_cells - 1), lit(grid.blocks))

    # Cells are small but compute-heavy, so each gets its own partition regardless of size.
    tiles, blocks = (
        df.withColumn("cell", explode(cells.cast("array<int>")))
        .repartitionById(n_cells, "cell")
        .groupBy("cell")
        for df, cells in ((rows.drop("is_anchor"), row_cells), (queries, anchor_cells))
    )
    hits = tiles.cogroup(blocks).applyInArrow(
        scan, ", ".join(f"{c} long" for c in _HIT_COLUMNS)
    )
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _scan_cell(
    candidates: pa.Table, anchors: pa.Table, width: int, k: int, same_label: bool
) -> list[tuple[int, int, int, int]]:
    """Return ``_HIT_COLUMNS`` rows for a block of anchors against one tile sorted by id."""
    vectors = as_matrix(candidates["vector"], width)
    anchor_vectors = as_matrix(anchors["anchor_vector"], width)
    dtype = score_type(anchor_vectors, vectors)
    tile = VectorTile(vectors.astype(dtype))
    ids = candidates["id"].to_numpy()
    unique_labels = pc.unique(candidates["label"])
    labels, anchor_labels = (
        pc.index_in(names, unique_labels).fill_null(-1).to_numpy()
        for names in (candidates["label"], anchors["anchor_label"])
    )
    hits = []
    for anchor_id, label, vector, windows in zip(
        anchors["anchor_id"].to_pylist(),
        anchor_labels,
        anchor_vectors.astype(dtype),
        anchors["windows"].to_pylist(),
    ):
        eligible = ((labels == label) == same_label) & (ids != anchor_id)
        top_hits = tile.best_in_windows(vector, eligible, np.array(windows).T, k)
        hits += [
            (anchor_id, window, ids[row], score) for window, row, score in top_hits
        ]
    return hits
