"""Shared DataFrame helpers for the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from staygrade.functions.columns import column
from staygrade.sources.scratch import materialize

MAX_BROADCAST_KEYS = 1_000_000
# Above this many keys per word, the Bloom filter's false positive rate reaches about 50%.
_MAX_KEYS_PER_WORD = 32
# Salts are hash-partitioned, so many salts per task are needed to balance the load.
_SALTS_PER_TASK = 32


def id_and_text(id_col: str, text_col: str) -> list[Column]:
    """Return the standard ``doc_id`` and ``text`` columns, treating null text as empty."""
    return [
        column(id_col).cast("long").alias("doc_id"),
        coalesce(column(text_col).cast("string"), lit("")).alias("text"),
    ]


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the ``pack_row`` struct and add ``extra_cols``, replacing same-named columns."""
    new_cols = {name.lower(): column.alias(name) for name, column in extra_cols.items()}
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_cols, *new_cols.values())


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bottom_k_by_hash(rows: DataFrame, row_hash: Column, k: int) -> DataFrame:
    """Return the k rows with the lowest 64-bit ``row_hash``, or all rows if there are fewer.

    A plain top-k sends k rows from every partition to a single task. To avoid that, prefilter with
    a threshold that about 2k rows pass in total, doubling it until at least k do. ``rows`` is
    scanned multiple times.
    """
    n_rows, n_expected = rows.count(), max(2 * k, 1)
    while n_expected < n_rows:
        candidates = rows.filter(row_hash < 2**64 * n_expected // n_rows - 2**63)
        if candidates.count() >= k:
            return candidates.orderBy(row_hash).limit(k)
        n_expected *= 2
    return rows.orderBy(row_hash).limit(k)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    **totals: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, using salting to avoid skew.

    Groups are salted by ``salt_by``. Each total is a pair: the partial aggregate per salt, and the
    function that merges the partial results. Keys must not be null. ``rows`` is scanned twice.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), shuffle_partitions(rows)))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(partial_agg.alias(name) for name, (partial_agg, _) in totals.items())
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: merge(name).over(window) for name, (_, merge) in totals.items()}
    )
    return salted.join(merged, [*keys, "_salt"]).drop("_salt")


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    limit: int = MAX_BROADCAST_KEYS,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups`` (one fixed-width row per key), avoiding skew from hot keys.

    Up to ``limit`` groups are broadcast. Above that, rows are Bloom-filtered on the first join key
    and salted by ``salt_by``, and each group row is replicated only to the salts that occur. Both
    inputs may be scanned multiple times.
    """
    n_groups = groups.count()
    if n_groups <= limit:
        return rows.join(broadcast(groups), list(keys), how)
    candidates, unmatched = _split_by_bloom_filter(
        rows, groups.select(keys[0]), n_groups, limit
    )
    n_salts = _SALTS_PER_TASK * shuffle_partitions(rows)
    salted = candidates.withColumn("_salt", pmod(xxhash64(salt_by), n_salts))
    salted_groups = (
        salted.select(*keys, "_salt").distinct().join(groups.hint("merge"), list(keys))
    )
    joined = salted.join(salted_groups.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    how: Literal["semi", "anti"],
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi-join or anti-join wide ``rows`` against ``keys``, a single fixed-width column.

    Up to ``limit`` keys are broadcast. Above that, a Bloom filter of ``limit`` 64-bit words is
    built, and only rows that pass it are shuffled for an exact join. If the keys would saturate the
    filter, all rows are shuffled. Every strategy gives the same result: null keys never match, and
    duplicate rows are all kept or all dropped. Both inputs may be scanned multiple times.
    """
    (key,) = keys.columns

    def join_with_hint(df: DataFrame, strategy: str) -> DataFrame:
        return df.join(keys.hint(strategy), key, how).select(rows.columns)

    n_keys = keys.count()
    if n_keys <= limit:
        return join_with_hint(rows, "broadcast")
    candidates, unmatched = _split_by_bloom_filter(rows, keys, n_keys, limit)
    filtered = join_with_hint(candidates, "merge")
    return filtered if how == "semi" else filtered.union(unmatched)


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches for ``keys`` and unmatched rows, without a shuffle.

    Use this instead of ``filter_by_keys`` when the caller runs its own join afterwards. Above
    ``limit`` keys, the candidates include false positives, or every row if the Bloom filter would
    be saturated.
    """
    (key,), n_keys = keys.columns, keys.count()
    if n_keys > limit:
        return _split_by_bloom_filter(rows, keys, n_keys, limit)
    matched, unmatched = (
        rows.join(broadcast(keys), key, how) for how in ("semi", "anti")
    )
    return matched.select(rows.columns), unmatched.select(rows.columns)


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches and unmatched rows using a Bloom filter of ``keys``."""
    if n_keys > n_words * _MAX_KEYS_PER_WORD:
        return rows, rows.limit(0)
    word, mask = _bloom_word_and_mask(keys.columns[0], n_words)
    bloom = materialize(
        keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    joined = rows.join(broadcast(bloom), word == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = joined.filter(might_match)
    unmatched = joined.filter(~might_match)
    return candidates.select(rows.columns), unmatched.select(rows.columns)


def _bloom_word_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index in a blocked Bloom filter and the mask of three bits it sets."""
    one = lit(1).cast("long")
    # The shift distance is taken modulo 64.
    a, b, c = (
        call_function("shiftleft", one, F.hash(lit(seed), key)) for seed in range(3)
    )
    return pmod(xxhash64(key), n_words), a.bitwiseOR(b).bitwiseOR(c)
