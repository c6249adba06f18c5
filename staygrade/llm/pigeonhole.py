"""Prune rows from skewed blocks before matrix multiplication, without losing any matching pair.

Pages generated from one template share even their rarest shingles, so they fill a block although
few of them match. However, matching sets differ in a bounded number of shingles. If the shingles
are hashed into more than a third as many groups, some group holds at most two of the differences.
Each group has seven cells, and seven masks of four cells such that any two cells are both excluded
by one of the masks (Pagh, "Locality-sensitive Hashing without False Negatives"). Matching sets
therefore have equal *signatures* under some mask. Rows that share a signature are compared by short
*sketches*, which give a lower bound on the distance between two sets. A row is pruned if no row of
another component passes both filters.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, lit, posexplode

from staygrade.llm.batches import ddl_to_arrow_schema, iter_chunks, to_batches
from staygrade.llm.frames import filter_by_keys
from staygrade.llm.shingles import shingle_sets
from staygrade.llm.text import mix64, split_words
from staygrade.llm.tiles import assign_tile_pairs, find_unresolved_rows
from staygrade.operators.joins import lookup_join
from staygrade.sources.scratch import materialize

# Below this similarity, matching sets can differ so much that signatures are not selective.
MIN_THRESHOLD = Fraction(1, 2)
_SKETCH_WORDS = 8
_TILE_ROWS = 2048
# Mask m includes cell c, both from 1 to 7, if m & c has an odd number of set bits.
_MASKS = (
    np.bitwise_count(np.bitwise_and.outer(*[np.arange(1, 8)] * 2)).astype(np.uint64) % 2
)
_SIGNATURES_SCHEMA = (
    "doc_id long, size long, sketch array<long>, own array<long>, above array<long>"
)


def compute_signatures(shingles: np.ndarray, threshold: Fraction) -> list[np.ndarray]:
    """Return a non-empty set's signatures for its own size class and for the next larger one.

    If two sets match, the smaller shares one of the larger set's own-class signatures.
    """
    ratio, hashes = 1.01 / threshold, mix64(shingles)
    own_class = int(math.log(len(shingles), ratio))
    signatures = []
    for size_class in (own_class, own_class + 1):
        max_size = math.ceil(ratio ** (size_class + 1))
        n_groups = 2 * max_size * (1 - threshold) // (1 + threshold) // 3 + 1
        # Seed each cell with a distinct value, so that different masks give different signatures.
        cells = mix64(np.arange(7 * n_groups, dtype=np.uint64) + (size_class << 32))
        np.add.at(cells, (shingles % len(cells)).view(np.int64), hashes)
        signatures.append((cells.reshape(n_groups, 7) @ _MASKS).ravel().view(np.int64))
    return signatures


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return a bit vector in which each shingle flips one bit.

    The Hamming distance of two sketches is at most the size of the sets' symmetric difference.
    """
    n_bits = 64 * _SKETCH_WORDS
    flips = np.bincount((mix64(shingles) % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flips % 2).view(np.int64)


def find_prunable_rows(
    rows: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``block, doc_id`` of rows that cannot match any other component of their block.

    ``rows`` is the output of ``find_unresolved_rows``. A block is not pruned if its signatures
    would not reduce the number of comparisons.
    """
    signatures = materialize(
        _build_signature_table(
            filter_by_keys(texts, rows.select("doc_id"), "semi"), width, threshold
        )
    )
    exploded = rows.join(signatures.hint("merge"), "doc_id").select(
        "*", posexplode(concat("own", "above")).alias("place", "signature")
    )
    bucketed = exploded.selectExpr(
        *(
            "doc_id",
            "component_id",
            "block AS parent",
            "xxhash64(block, signature) AS block",
        ),
        *("1 AS weight", "place < size(own) AS is_own"),
    )
    buckets = find_unresolved_rows(bucketed, has_own=(F.max("is_own"), F.max)).filter(
        "has_own"
    )

    tile_costs = rows.groupBy(col("block").alias("parent")).agg(
        (count_if("outside") * count("*").cast("double")).alias("pairs")
    )
    signature_costs = buckets.groupBy("parent").agg(
        expr("sum(double(outside_weight)) AS fewer")
    )
    eligible = tile_costs.join(signature_costs, "parent", "left").filter(
        "coalesce(fewer, 0) < pairs"
    )
    eligible = materialize(eligible.select("parent"))
    assignments = assign_tile_pairs(
        lookup_join(buckets, eligible, ["parent"]), lit(_TILE_ROWS)
    )
    candidates = _filter_by_sketch_distance(
        assignments.join(signatures.hint("merge"), "doc_id"), threshold
    )

    members = lookup_join(
        rows.selectExpr("block AS parent", "doc_id"), eligible, ["parent"]
    )
    prunable = members.join(candidates.hint("merge"), ["parent", "doc_id"], "anti")
    return prunable.withColumnRenamed("parent", "block")


def _build_signature_table(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    schema = ddl_to_arrow_schema(_SIGNATURES_SCHEMA)

    def build_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, bounds = shingle_sets(split_words(chunk["text"]), width)
            sets = zip(chunk["doc_id"].to_pylist(), np.split(shingles, bounds[1:-1]))
            rows = (
                (
                    doc_id,
                    len(entries),
                    parity_sketch(entries),
                    *compute_signatures(entries, threshold),
                )
                for doc_id, entries in sets
                if len(entries)
            )
            yield from to_batches(rows, schema)

    return texts.mapInArrow(build_signature_batches, _SIGNATURES_SCHEMA)


def _filter_by_sketch_distance(
    assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``parent, doc_id`` of rows that may match another component in their tile pair."""
    numerator, denominator = threshold.as_integer_ratio()
    distances = (
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    join_condition = expr(
        "a.block = b.block AND a.product = b.product AND a.side = -b.side"
        " AND a.component_id != b.component_id"
        f" AND ({' + '.join(distances)}) * {denominator + numerator}L <= (a.size + b.size) * {denominator - numerator}"
    )
    candidates = assignments.alias("a").join(
        assignments.alias("b").hint("merge"), join_condition, "semi"
    )
    return candidates.select("parent", "doc_id").distinct()
