"""Means and co-moments: sufficient statistics for scaling, correlation and least squares.

Their size depends only on the number of columns, and adding the moments of two datasets gives those
of their union. One pass thus serves any number of models: per fold, feature subset or micro-batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from staygrade.functions.columns import quoted
from staygrade.functions.matrices import double_array_sql, to_column_matrix
from staygrade.session import MAX_FEATURES, MAX_GROUPS

# Number of tasks per group that merge partial aggregates before they are collected to the driver.
_MERGE_TASKS = 32
_PACKED_SCHEMA = "group string, packed binary"


@dataclass(frozen=True)
class Moments:
    """Statistics of a non-empty dataset. ``comoment`` holds the sums of centered cross-products."""

    names: tuple[str, ...]
    count: int
    mean: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray
    comoment: np.ndarray

    @classmethod
    def of(cls, names: Sequence[str], rows: np.ndarray) -> Self:
        is_finite = np.isfinite(rows).all(axis=0)
        if not is_finite.all():
            raise ValueError(
                f"{names[is_finite.argmin()]} holds a missing or infinite value"
            )
        mean = rows.mean(axis=0)
        centered = rows - mean
        return cls(
            tuple(names),
            len(rows),
            mean,
            rows.min(0),
            rows.max(0),
            centered.T @ centered,
        )

    def __add__(self, other: Self) -> Self:
        # Chan, Golub and LeVeque's pairwise update, which is numerically stable for large means.
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return type(self)(
            self.names,
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.minimum, other.minimum),
            np.maximum(self.maximum, other.maximum),
            self.comoment + other.comoment + correction,
        )

    def select(self, names: Sequence[str]) -> Self:
        idx = np.array([self.names.index(name) for name in names], dtype=int)
        vectors = (self.mean[idx], self.minimum[idx], self.maximum[idx])
        return type(self)(
            tuple(names), self.count, *vectors, self.comoment[np.ix_(idx, idx)]
        )

    @property
    def constant(self) -> np.ndarray:
        return self.minimum == self.maximum

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix; exactly 0 for constant columns despite rounding error."""
        non_constant = ~self.constant
        return self.comoment / self.count * np.outer(non_constant, non_constant)

    def pack(self) -> np.ndarray:
        parts = (
            [self.count],
            self.mean,
            self.minimum,
            self.maximum,
            self.comoment.ravel(),
        )
        return np.concatenate(parts)

    @classmethod
    def unpack(cls, names: Sequence[str], packed: Sequence[float]) -> Self:
        matrix = np.reshape(packed[1:], (-1, len(names)))
        return cls(tuple(names), int(packed[0]), *matrix[:3], matrix[3:])


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> dict[str, Moments]:
    """Compute moments per group, such as a split or fold, keyed by the group value as a string.

    A few square matrices per group are collected to the driver, so the input is limited to the
    session's ``MAX_GROUPS`` groups and ``MAX_FEATURES`` columns plus a label.
    """
    spark = df.sparkSession
    if len(columns) > MAX_FEATURES.of(spark) + 1:
        raise MAX_FEATURES.exceeded(spark, f"a fit of {len(columns)} columns")
    max_groups = MAX_GROUPS.of(spark)
    group_limit_error = MAX_GROUPS.exceeded(spark, group_col)

    def merge_packed(packed: Sequence[bytes]) -> Moments:
        return reduce(
            add, (Moments.unpack(columns, np.frombuffer(buf)) for buf in sorted(packed))
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Moments] = {}
        for batch in batches:
            groups = batch.column(0).dictionary_encode()
            values = to_column_matrix(batch.column(1), len(columns))
            for group_idx, key in enumerate(groups.dictionary.to_pylist()):
                group_mask = groups.indices.to_numpy() == group_idx
                partial = Moments.of(columns, values.compress(group_mask, axis=1).T)
                totals[key] = totals[key] + partial if key in totals else partial
            if len(totals) > max_groups:
                raise group_limit_error
        for key, total in totals.items():
            yield pa.record_batch({"group": [key], "packed": [total.pack().tobytes()]})

    def merge(partials: pa.Table) -> pa.Table:
        total = merge_packed(partials["packed"].to_pylist())
        return pa.table(
            {"group": partials["group"][:1], "packed": [total.pack().tobytes()]}
        )

    input_df = df.selectExpr(
        f"CAST({quoted(group_col)} AS STRING) AS g", double_array_sql(columns)
    )
    salted_df = input_df.mapInArrow(aggregate_partition, _PACKED_SCHEMA).withColumn(
        "lane", spark_partition_id() % _MERGE_TASKS
    )
    collected: dict[str, list[bytes]] = {}
    for key, packed in (
        salted_df.groupBy("group", "lane").applyInArrow(merge, _PACKED_SCHEMA).collect()
    ):
        collected.setdefault(key, []).append(packed)
    if len(collected) > max_groups:
        raise group_limit_error
    return {key: merge_packed(partials) for key, partials in sorted(collected.items())}


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over the whole DataFrame, or return None if it is empty."""
    return compute_moments_by_group(
        df.withColumn("_all", lit("")), columns, "_all"
    ).get("")
