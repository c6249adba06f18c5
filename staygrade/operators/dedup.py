"""Deduplication operators.

Rows are partially aggregated before the shuffle, so even a heavily duplicated row is shuffled only
once per input partition.
"""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, max_by, struct

from staygrade.functions.columns import quoted


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of ``columns`` for comparing rows."""
    dtypes = dict(df.dtypes)
    # Adding zero normalizes -0.0 to 0.0, so both hash to the same value.
    exprs = (
        quoted(name) + (" + 0D" if dtypes[name] == "double" else "") for name in columns
    )
    return expr(f"unhex(sha2(to_json(struct({', '.join(exprs)})), 256))")


def keep_first(
    df: DataFrame,
    order_by: Sequence[str],
    keep: Collection[str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first row in that order.

    Nulls compare equal. If ``keep`` is given, key columns outside it are compared by digest and
    dropped before the shuffle. ``count_col`` names an optional column for each group's row count.
    """
    key_cols = [name for name in df.columns if name not in order_by]
    hashed_cols = (
        [] if keep is None else [name for name in key_cols if name not in keep]
    )
    digest = [row_digest(df, hashed_cols).alias("_digest")] if hashed_cols else []
    grouped = df.groupBy(
        *digest, *(quoted(name) for name in key_cols if name not in hashed_cols)
    )
    count_agg = [count("*").alias(count_col)] if count_col else []
    if len(order_by) == 1:
        # A scalar min runs as a hash aggregate, whereas min over a struct requires a sort.
        return grouped.agg(F.min(order_by[0]).alias(order_by[0]), *count_agg).drop(
            "_digest"
        )
    first_df = grouped.agg(F.min(struct(*order_by)).alias("_first"), *count_agg)
    return first_df.select("*", "_first.*").drop("_first", "_digest")


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys`` across its entire history.

    A single task holds each key's state. To keep a retry storm from overloading it, each Arrow
    batch is deduplicated before the shuffle. Only the key columns are sent to Python.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(batch: pa.Array) -> pa.Array:
        rows = pa.Table.from_struct_array(batch).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_rows = rows.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.isin(rows["_row"], first_rows["_row_min"]))

    return stream.filter(
        is_first_in_batch.asNondeterministic()(struct(*keys))
    ).dropDuplicates(keys)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Nulls sort first."""
    payload = struct(*(quoted(name) for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")
