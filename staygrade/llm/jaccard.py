"""Group near-duplicates by an exact Jaccard join, computed as a blocked sparse matrix product.

With ``A`` as the document-by-shingle incidence matrix, ``A @ A.T`` holds all overlaps. Nearly all
of that product is below the minimum overlap for the two set sizes, and is never computed:

1. Identical rows of ``A`` are deduplicated, and its columns are ordered from rare to common.
2. By the size bounds, linked rows share several of their prefix columns. Such columns form blocks,
   and a row is pruned from blocks where it has too few entries, such as from one shared line.
3. Tasks multiply blocks, accumulate the overlaps, discard pairs below the bound, and emit only a
   spanning star for each connected component.
4. A large block is split into tiles. Tiles are first multiplied with themselves, which connects
   most of a large duplicate cluster in linear time. The rows outside that cluster are then
   multiplied with every tile of the block, so no link that could merge two components is missed.
5. Where many rows remain unresolved, as with pages made from one template, an exact ``pigeonhole``
   filter first prunes those that cannot link with another component.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, least, lit

from staygrade.functions.columns import column
from staygrade.llm.batches import ddl_to_arrow_schema, iter_chunks, to_batches
from staygrade.llm.components import connected_components
from staygrade.llm.frames import (
    filter_by_keys,
    id_and_text,
    pack_row,
    unpack_row,
    with_group_totals,
)
from staygrade.llm.pigeonhole import MIN_THRESHOLD, find_prunable_rows
from staygrade.llm.shingles import (
    prefix_entries,
    component_roots,
    shingle_sets,
    prefix_slack,
    table_slots,
)
from staygrade.llm.text import split_words
from staygrade.llm.tiles import (
    assign_diagonal_tiles,
    assign_tile_pairs,
    find_unresolved_rows,
)
from staygrade.operators.joins import repartition_small_scan
from staygrade.sources.scratch import materialize

# Shingles and words are counted in two hash tables, sharded into strips that separate tasks sum.
_STRIPS, _STRIP_SLOTS = 128, 1 << 14
# Minimum weight of a short row, because a product's memory is quadratic in its row count.
_MIN_WEIGHT = 1024
# Each extra tile replicates a block's rows, so beyond this count the tile size grows instead.
_PREFERRED_TILES, _TILE_GROWTH = 16, 8
# A block is large if the rows outside its highest-weight component fill more tiles than this.
_LARGE_BLOCK_TILES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if the Jaccard index of their ``width``-word shingles reaches ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    is one shingle. Shingles are compared by their length and a 54-bit hash.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.bound <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def bound(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = 1 << 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest linked id) for each row.

    Links are followed transitively, and the threshold is inclusive. A null, empty or blank text
    has no shingles and no links. Rows with the same id are each compared, and share one component.
    A row with a null id has no links and a null component. Long texts are not truncated, extra
    columns are ignored, and empty input gives an empty result. ``tile_shingles`` only controls the
    size of each matrix product and never changes the result.
    """
    texts = repartition_small_scan(docs.select(*id_and_text(id_col, text_col)))
    doc_stats, grades = _compute_shingle_stats(texts, similarity)
    linkable = doc_stats.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_groups = with_group_totals(
        linkable, ["fingerprint"], "doc_id", first=(F.min("doc_id"), F.min)
    )
    exact_groups = materialize(exact_groups.drop("fingerprint"))
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))).alias("weight")
    slack = F.min("spare").alias("spare")
    unique_docs = (
        exact_groups.filter("doc_id = first").groupBy("doc_id").agg(weight, slack)
    )
    entries = _shared_prefix_entries(texts, similarity, grades).join(
        unique_docs, "doc_id"
    )
    members = materialize(
        _assign_blocks(materialize(entries.groupBy(entries.columns).count()))
    )
    rows = docs.select(*id_and_text(id_col, text_col))
    rows = materialize(filter_by_keys(rows, members.select("doc_id"), "semi"))

    links = _link_tile_rows(
        assign_diagonal_tiles(members, tile_shingles), rows, similarity
    )
    components = connected_components(
        links.union(exact_groups.select("doc_id", "first"))
    )
    tiled = members.filter(col("block_weight") > tile_shingles)
    if not tiled.isEmpty():
        assignments = _assign_remaining_tiles(
            tiled, components, rows, similarity, tile_shingles
        )
        components = connected_components(
            _link_tile_rows(assignments, rows, similarity).union(components)
        )
    return doc_stats.join(components, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each ``find_near_duplicates`` component.

    All columns are preserved. Rows with no words or a null id are kept, and rows with the same id
    are kept or dropped together.
    """
    components = find_near_duplicates(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    rows = docs.select(pack_row(), column(id_col).alias("doc_id"))
    return unpack_row(filter_by_keys(rows, duplicate_ids, "anti"), {})


def _compute_shingle_stats(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, np.ndarray]:
    """Compute set sizes, fingerprints, and shingle and word frequency grades in one pass."""
    ddl = "doc_id long, n_shingles long, spare long, fingerprint binary, strip int, counts binary"
    schema = ddl_to_arrow_schema(ddl)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        strips = np.zeros((_STRIPS, _STRIP_SLOTS), np.uint32)
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            shingles, bounds = shingle_sets(words, similarity.width)
            for table, hashes in zip(strips.reshape(2, -1), (shingles, words.hashes)):
                np.add.at(table, table_slots(hashes, table), np.uint32(1))
            sizes = np.diff(bounds)
            sets = np.split(shingles, bounds[1:-1])
            slacks = prefix_slack(sizes, similarity.bound)
            for doc_id, slack, shingle_set in zip(
                chunk["doc_id"].to_pylist(), slacks.tolist(), sets
            ):
                yield doc_id, len(shingle_set), slack, blake2b(
                    shingle_set, digest_size=16
                ).digest(), None, None
        for strip in np.flatnonzero(strips.any(axis=1)).tolist():
            yield None, None, None, None, strip, zlib.compress(strips[strip], 1)

    stats = materialize(
        texts.mapInArrow(
            lambda batches: to_batches(compute_stats(batches), schema), ddl
        )
    )
    strips = stats.filter("strip IS NOT NULL").select("strip", "counts")
    return stats.filter("strip IS NULL").drop(
        "strip", "counts"
    ), _grade_slot_frequencies(strips)


def _grade_slot_frequencies(strips: DataFrame) -> np.ndarray:
    """Sum the per-task counts, and grade each slot by how far it exceeds hash collision noise.

    The grades only order the columns. Any order gives the same links; this one gives small blocks.
    """
    ddl = "strip int, counts binary"
    schema = ddl_to_arrow_schema(ddl)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(_STRIP_SLOTS, np.int64))
        for batch in batches:
            for strip, counts in zip(batch["strip"].to_pylist(), batch["counts"]):
                sums[strip] += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        return to_batches(
            ((strip, total.tobytes()) for strip, total in sums.items()), schema
        )

    table = np.zeros((_STRIPS, _STRIP_SLOTS), np.int64)
    for strip, counts in (
        strips.repartition("strip").mapInArrow(sum_counts, ddl).collect()
    ):
        table[strip] = np.frombuffer(counts, np.int64)
    shingle_counts, word_counts = table.reshape(2, -1) + 1
    one_sigma_below, median = np.percentile(shingle_counts, [16, 50])
    excess = (shingle_counts - median) / (4 * (median - one_sigma_below) + 4)
    grades = np.log2(np.maximum([excess, word_counts / np.median(word_counts)], 1))
    return np.minimum(np.ceil(grades), 15).astype(np.uint8)


def _shared_prefix_entries(
    texts: DataFrame, similarity: SimilarityConfig, grades: np.ndarray
) -> DataFrame:
    """Return ``doc_id, key, block`` per prefix entry, omitting rare keys unique to one document.

    Rare keys are grouped here, so their entries already have a ``block`` and need no ``key``.
    A common key may cover much of the corpus, so its entries keep the key and have no block yet.
    """

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, bounds = shingle_sets(
                split_words(chunk["text"]), similarity.width, grades
            )
            rows, keys, is_common = prefix_entries(shingles, bounds, similarity.bound)
            ids = chunk["doc_id"].take(rows)
            yield pa.record_batch({"key": keys, "doc_id": ids, "common": is_common})

    key_window = Window.partitionBy("key", expr("if(common, doc_id, NULL)"))
    min_id = F.min("doc_id").over(key_window)
    max_id = F.max("doc_id").over(key_window)
    return (
        texts.mapInArrow(extract_entries, "key long, doc_id long, common boolean")
        .withColumns({"block": min_id, "last": max_id})
        .filter("common OR block < last")
        .selectExpr(
            "doc_id", "if(common, key, NULL) AS key", "if(common, NULL, block) AS block"
        )
    )


def _assign_blocks(entries: DataFrame) -> DataFrame:
    """Return ``block, doc_id, weight, block_weight`` such that any two linked rows share a block.

    Each key goes to the block identified by its smallest doc id, and that block is merged into the
    lowest block containing that document. A duplicate cluster thus forms one block, not one per key.
    """
    id_range_aggs = {
        "block": (F.min("doc_id"), F.min),
        "last": (F.max("doc_id"), F.max),
    }
    pruning_window = Window.partitionBy("doc_id").orderBy("count", desc("block"))
    common = entries.filter("key IS NOT NULL").drop("block")
    rare = entries.filter("key IS NULL")
    members = (
        with_group_totals(common, ["key"], "doc_id", **id_range_aggs)
        .filter("block < last")
        .drop("last")
        .unionByName(rare)
        .groupBy("doc_id", "weight", "spare", "block")
        .agg(F.sum("count").alias("count"))
        .withColumn("given_up", F.sum("count").over(pruning_window))
        .filter("given_up > spare")
        .select("doc_id", "weight", "block")
        .withColumn("first", F.min("block").over(Window.partitionBy("doc_id")))
    )
    target_agg = (F.min(expr("if(doc_id = block, first, block)")), F.min)
    size_agg = (count("*"), F.sum)
    merged = with_group_totals(
        materialize(members), ["block"], "doc_id", home=target_agg, size=size_agg
    )
    merged = (
        merged.filter("size > 1")
        .selectExpr("home AS block", "doc_id", "weight")
        .distinct()
    )
    return with_group_totals(
        merged, ["block"], "doc_id", block_weight=(F.sum("weight"), F.sum)
    )


def _assign_remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Assign rows of tiled blocks to tile pairs, covering every pair that may merge components."""
    labelled = members.join(components, "doc_id", "left").selectExpr(
        "block", "doc_id", "weight", "coalesce(component_id, doc_id) AS component_id"
    )
    rows = find_unresolved_rows(labelled)
    large_block_rows = rows.filter(
        col("outside_weight") > _LARGE_BLOCK_TILES * tile_shingles
    )
    if similarity.bound >= MIN_THRESHOLD and not large_block_rows.isEmpty():
        prunable = find_prunable_rows(
            large_block_rows, texts, similarity.width, similarity.bound
        )
        rows = find_unresolved_rows(
            rows.join(prunable, prunable.columns, "anti").select(labelled.columns)
        )
    preferred_size = greatest(
        col("block_weight") / _PREFERRED_TILES, lit(tile_shingles)
    )
    return assign_tile_pairs(
        rows, least(preferred_size, lit(tile_shingles * _TILE_GROWTH))
    )


def _link_tile_rows(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Multiply the rows of each (block, product) group, and link each to its component root."""
    ddl = "doc_id long, first long"
    schema = ddl_to_arrow_schema(ddl)
    key_cols = ("block", "product", "side", "doc_id")

    def iter_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            shingles, bounds = shingle_sets(
                split_words(chunk["text"]), similarity.width
            )
            key_values = (chunk[name].to_pylist() for name in key_cols)
            yield from zip(*key_values, np.split(shingles, bounds[1:-1]))

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(iter_matrix_rows(batches), itemgetter(0, 1)):
            distinct = dict.fromkeys(
                (*row[2:4], row[4].tobytes()) for row in group if len(row[4])
            )
            sides, ids, buffers = zip(*distinct)
            sets = [np.frombuffer(buffer, np.uint64) for buffer in buffers]
            roots = component_roots(
                sets, similarity.bound, sides.count(-1) if sides[0] else None
            )
            for doc_id, root in zip(ids, roots):
                if doc_id != ids[root]:
                    yield doc_id, ids[root]

    return (
        assignments.select(*key_cols)
        .join(texts, "doc_id")
        .repartition("block", "product")
        .sortWithinPartitions(*key_cols)
        .mapInArrow(lambda batches: to_batches(find_links(batches), schema), ddl)
    )
