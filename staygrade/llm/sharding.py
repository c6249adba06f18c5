"""Assign rows to shards using consistent hashing with bounded loads.

The method is that of Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads".
Spark counts the rows at each ring position, the driver resolves overflow from these counts, and
each row's rank within its position then determines its shard.
"""

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from staygrade.functions.columns import column
from staygrade.llm.frames import pack_row, unpack_row
from staygrade.session import create_local_df
from staygrade.sources.scratch import materialize

# A position is salted into cells once it exceeds both this row count and four times the mean.
_MIN_CELL_ROWS = 64
# A cell above this multiple of its target size is skewed, which does not happen with distinct ids.
_SKEW_FACTOR = 3
_RUNS_SCHEMA = (
    "position long, cell long, low long, high long, shard int, first_slot long"
)


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with ``virtual_nodes`` nodes per shard and ``positions`` key buckets.

    A node's position does not depend on the number of shards, so adding a shard moves no existing
    node. Use several times more positions than nodes, and than the desired number of tasks. At most
    1.25 counts per position are ever collected or broadcast, regardless of table size.
    """

    shards: int
    virtual_nodes: int = 128
    positions: int = 1 << 14
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes, self.positions) < 1:
            raise ValueError(
                "a ring needs at least one shard, virtual node and position"
            )

    def nodes(self) -> list[tuple[float, int]]:
        """Return the (position, shard) of every virtual node in clockwise order."""

        def hash_node(shard: int, node: int) -> float:
            digest = hashlib.blake2b(
                f"{self.seed}:{shard}:{node}".encode(), digest_size=8
            ).digest()
            return int.from_bytes(digest) / 2**64 * self.positions

        return sorted(
            (hash_node(shard, node), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int, slack: float) -> list[int]:
        """Return each shard's row capacity. Without slack, they sum to exactly ``n_rows``."""
        if slack:
            return [math.ceil((1 + slack) * n_rows / self.shards)] * self.shards
        rows_per_shard, remainder = divmod(n_rows, self.shards)
        return [rows_per_shard + (shard < remainder) for shard in range(self.shards)]


def assign_shards(
    docs: DataFrame,
    ring: HashRing,
    *,
    key: Column | None = None,
    slack: float = 0.0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    A row maps to the first node clockwise from the hash of its ``key``, by default its id. No shard
    exceeds ``1 + slack`` times the mean; with no slack, row counts differ by at most one. A full
    shard keeps the rows nearest to its nodes, and the rest overflow clockwise to the next shard
    with capacity. Rows with equal keys are therefore colocated unless a shard fills up at their
    position.

    A null key hashes like any other value, and duplicate rows each get a slot. Keys are not
    truncated before hashing. Empty input gives empty output, and existing ``shard`` and ``slot``
    columns are replaced. The input is read up to four times and must be deterministic; its rows
    are shuffled once. Its partitioning and order matter only among rows with the same key and id,
    and at positions skewed by such rows.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    spark = docs.sparkSession
    key_hash = xxhash64(lit(ring.seed), column(id_col) if key is None else key)
    rows = docs.select(
        pack_row(), column(id_col).alias("doc_id"), key_hash.alias("hash")
    )
    rows, cells = _salt_hot_positions(
        rows.withColumn("position", pmod("hash", ring.positions)), ring
    )

    capacities = ring.capacities(sum(count for _, _, count in cells), slack)
    runs = broadcast(
        create_local_df(
            spark, _allocate_cells_to_shards(cells, ring, capacities), _RUNS_SCHEMA
        )
    )
    cell_window = Window.partitionBy("position", "cell").orderBy("hash", "doc_id")
    assigned = (
        rows.withColumn("rank", row_number().over(cell_window) - 1)
        .join(runs, ["position", "cell"])
        .filter("low <= rank AND rank < high")
    )
    return unpack_row(
        assigned, {"shard": col("shard"), "slot": expr("first_slot + rank - low")}
    )


def write_shards(assigned: DataFrame, out_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        out_dir
    )


def _salt_hot_positions(
    rows: DataFrame, ring: HashRing
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Salt hot positions by id, and return the rows along with every (position, cell, row count).

    If null or duplicate ids leave a cell skewed, its position is salted by generated row ids
    instead. Those are nondeterministic across reads, so the affected rows are materialized.
    """
    counts = dict(rows.groupBy("position").count().collect())
    limit = max(_MIN_CELL_ROWS, 4 * math.ceil(sum(counts.values()) / ring.positions))
    unsalted_cells = [
        (position, 0, count) for position, count in counts.items() if count <= limit
    ]
    hot_positions = [
        (pos, math.ceil(count / limit))
        for pos, count in counts.items()
        if count > limit
    ]
    salt_factors = broadcast(
        create_local_df(rows.sparkSession, hot_positions, "position long, ways long")
    )
    id_salt = coalesce(pmod(xxhash64("doc_id"), "ways"), lit(0))
    rows = rows.join(salt_factors, "position", "left").withColumn("cell", id_salt)
    salted_cells = (
        _cell_counts(rows.filter("ways IS NOT NULL")) if hot_positions else []
    )
    if skewed := {
        position for position, _, count in salted_cells if count > _SKEW_FACTOR * limit
    }:
        is_skewed = col("position").isin(sorted(skewed))
        row_salt = pmod(xxhash64(monotonically_increasing_id()), "ways")
        resalted = materialize(rows.filter(is_skewed).withColumn("cell", row_salt))
        rows = rows.filter(~is_skewed).union(resalted)
        salted_cells = [
            cell for cell in salted_cells if cell[0] not in skewed
        ] + _cell_counts(resalted)
    return rows, unsalted_cells + salted_cells


def _cell_counts(rows: DataFrame) -> list[tuple[int, int, int]]:
    return list(map(tuple, rows.groupBy("position", "cell").count().collect()))


def _allocate_cells_to_shards(
    cells: Sequence[tuple[int, int, int]], ring: HashRing, capacities: Sequence[int]
) -> Iterator[tuple]:
    """Yield ``_RUNS_SCHEMA`` rows that map each cell's rank ranges to a shard and starting slot."""
    node_positions, node_shards = zip(*ring.nodes())
    loads = [0] * ring.shards
    pending = []
    for position, cell, count in cells:
        node = bisect_left(node_positions, position) % len(node_positions)
        pending.append(
            (
                (node_positions[node] - position) % ring.positions,
                position,
                cell,
                node,
                0,
                count,
            )
        )
    pending.sort()
    while pending:
        overflow = []
        for distance, position, cell, node, offset, count in pending:
            shard = node_shards[node]
            if n_assigned := min(count - offset, capacities[shard] - loads[shard]):
                yield position, cell, offset, offset + n_assigned, shard, loads[shard]
                loads[shard] += n_assigned
            if offset + n_assigned < count:
                next_node = (node + 1) % len(node_positions)
                overflow.append(
                    (distance, position, cell, next_node, offset + n_assigned, count)
                )
        pending = overflow
