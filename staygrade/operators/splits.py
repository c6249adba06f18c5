"""Exact-size random splits that are deterministic for a given seed and set of row keys."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, struct, when

from staygrade.functions.columns import seeded_hash

# Each counting pass resolves this many more bits of the cutoff row's hash.
_BITS_PER_PASS = 12
# Stop counting and sort the candidates once at most this many remain.
SORT_ROWS = 10_000


def rows_for_share(n_rows: int, share: float) -> int:
    """Return ``ceil(share * n_rows)``, using the exact decimal share to avoid float error."""
    return math.ceil(Fraction(str(share)) * n_rows)


def held_out(
    df: DataFrame,
    keys: Sequence[str],
    share: float,
    seed: int,
    salt: str,
    sort_rows: int = SORT_ROWS,
) -> Column:
    """Return a predicate that matches exactly ``ceil(share * n)`` uniformly sampled rows.

    The sample is the rows with the lowest hashes of their unique ``keys``. The cutoff is found by
    counting hashes by prefix (radix select), which avoids sorting or shuffling the table. Three
    passes over the key columns are enough for a hundred billion rows.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {share}")
    key_hash = seeded_hash(seed, salt, keys)
    candidates_df = df.select(key_hash.alias("_draw"), *keys)
    n_remaining = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = shiftright("_draw", shift)
        bucket_sizes = sorted(candidates_df.groupBy(prefix).count().collect())
        if n_remaining is None:
            n_remaining = rows_for_share(sum(size for _, size in bucket_sizes), share)
        if n_remaining == 0:
            return lit(False)
        for bucket, size in bucket_sizes:
            if n_remaining <= size:
                break
            n_remaining -= size
        candidates_df = candidates_df.filter(prefix == bucket)
        if size <= sort_rows:
            break
    cutoff_row = candidates_df.orderBy(*candidates_df.columns).take(n_remaining)[-1]
    cutoff = [
        lit(v).cast(field.dataType)
        for v, field in zip(cutoff_row, candidates_df.schema)
    ]
    return _as_struct([key_hash, *map(F.col, keys)]) <= _as_struct(cutoff)


def _as_struct(columns: Sequence[Column]) -> Column:
    return struct(*(col.alias(f"_{i}") for i, col in enumerate(columns)))


def train_test_label(
    df: DataFrame, keys: Sequence[str], share: float, seed: int
) -> Column:
    """Label exactly ``ceil(share * n)`` random rows as ``test`` and the rest as ``train``."""
    return when(held_out(df, keys, share, seed, "test"), "test").otherwise("train")


def split_train_test(
    df: DataFrame, keys: Sequence[str], share: float, seed: int
) -> DataFrame:
    """Add a ``split`` column that holds ``train`` or ``test``."""
    return df.withColumn("split", train_test_label(df, keys, share, seed))


def split_validation(
    df: DataFrame, keys: Sequence[str], share: float, seed: int
) -> DataFrame:
    """Reassign a fraction of the rows whose ``split`` is ``train`` to ``validation``."""
    is_train = F.col("split") == "train"
    is_val = held_out(df.filter(is_train), keys, share, seed, "validation")
    return df.withColumn(
        "split", when(is_train & is_val, "validation").otherwise(F.col("split"))
    )
