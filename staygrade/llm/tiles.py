"""Assign each block's rows to tile pairs of bounded size that cover all required comparisons.

Input rows have a ``block``, a ``doc_id`` and a ``weight``. Each assignment adds ``product``, the
tile pair's id, and ``side``: 0 for a tile compared with itself, otherwise -1 or 1 for the two tiles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from staygrade.llm.frames import with_group_totals
from staygrade.sources.scratch import materialize


def assign_diagonal_tiles(rows: DataFrame, tile_weight: int) -> DataFrame:
    """Assign a small block to one tile, and each row of a large block to two, so tiles overlap."""
    fill_ratio = col("block_weight") / tile_weight
    n_tiles = when(fill_ratio <= 1, 1).otherwise(ceil(2 * fill_ratio))
    tile_ids = explode(
        array_distinct(array(_tile_id(n_tiles, 0), _tile_id(n_tiles, 1)))
    )
    return rows.select("*", tile_ids.alias("product"), lit(0).alias("side"))


def find_unresolved_rows(
    rows: DataFrame, **totals: tuple[Column, Callable[[str], Column]]
) -> DataFrame:
    """Materialize and return the rows of blocks that have more than one ``component_id``.

    Adds ``block_weight``, any extra per-block ``totals``, ``outside`` (whether the row is outside
    the block's heaviest component) and ``outside_weight`` (the total weight of such rows).
    """
    weight_agg = (F.sum("weight"), F.sum)
    component_keys = ["block", "component_id"]
    weighted = with_group_totals(
        materialize(rows), component_keys, "doc_id", share=weight_agg
    )
    totals |= {
        "main": (F.max(struct("share", "component_id")), F.max),
        "block_weight": weight_agg,
    }
    flagged = with_group_totals(
        materialize(weighted), ["block"], "doc_id", **totals
    ).selectExpr(
        "* EXCEPT (share, main)",
        "component_id != main.component_id AS outside",
        "block_weight - main.share AS outside_weight",
    )
    return materialize(flagged.filter("outside_weight > 0"))


def assign_tile_pairs(rows: DataFrame, tile_weight: Column) -> DataFrame:
    """Assign the output of ``find_unresolved_rows`` to tile pairs.

    Each pair of rows in a block is compared once, unless both are in its heaviest component. A
    block that fits in one tile is not split.
    """
    n_outer = ceil(col("outside_weight") / tile_weight)
    n_inner = ceil(expr("block_weight - outside_weight") / tile_weight)
    single_tile_case = when(col("block_weight") <= tile_weight, 0)
    is_outside = col("outside")
    # Tiles for rows outside the heaviest component are numbered first.
    tile = single_tile_case.when(is_outside, _tile_id(n_outer, 0)).otherwise(
        n_outer + _tile_id(n_inner, 0)
    )
    last_paired_tile = single_tile_case.when(
        is_outside, n_outer + n_inner - 1
    ).otherwise(n_outer - 1)
    paired_tiles = explode(sequence(lit(0), last_paired_tile))
    return rows.select("*", tile.alias("tile"), paired_tiles.alias("other")).selectExpr(
        "* EXCEPT (tile, other)",
        "shiftleft(least(tile, other), 32) + greatest(tile, other) AS product",
        "int(signum(tile - other)) AS side",
    )


def _tile_id(n_tiles: Column, seed: int) -> Column:
    return pmod(xxhash64("block", "doc_id", lit(seed)), n_tiles)
