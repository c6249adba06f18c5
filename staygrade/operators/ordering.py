"""Row numbering and cumulative aggregates that avoid moving a whole table or group to one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    first,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from staygrade.session import create_local_df
from staygrade.sources.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row counter, below the partition ID.
_COUNTER_BITS = 33


def row_positions(
    df: DataFrame, order_by: Sequence[str], output_col: str = "id"
) -> DataFrame:
    """Return the ``order_by`` columns with a consecutive, zero-based row number.

    ``order_by`` must be a unique key, and only these columns are sorted. Rows are numbered within
    each sorted partition, then offset by the total size of the preceding partitions.
    """
    row_id = monotonically_increasing_id()
    sorted_df = materialize(
        df.select(*order_by).orderBy(*order_by).withColumn("_counter", row_id)
    )
    sorted_df = sorted_df.withColumn("_part", shiftright("_counter", _COUNTER_BITS))
    # Collects only one row per partition, regardless of table size.
    sizes = sorted(sorted_df.groupBy("_part").count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = [
        (part, start - (part << _COUNTER_BITS))
        for (part, _), start in zip(sizes, starts)
    ]
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, "_part long, _shift long")
    )
    position = (col("_counter") + col("_shift")).alias(output_col)
    return sorted_df.join(offsets_df, "_part").select(*order_by, position)


def join_positions(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Join the output of ``row_positions`` back to the original rows or a subset of them."""
    # Force a sort-merge join: both sides grow with the data, but their compressed sizes could
    # make either look small enough to broadcast.
    return df.join(positions_df.hint("merge"), positions_df.columns[:-1])


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "id"
) -> DataFrame:
    """Add consecutive, zero-based row numbers ordered by a unique, non-null key."""
    return join_positions(df, row_positions(df, order_by, output_col))


def running(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    by: Sequence[str],
    block: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the cumulative (``running``) and whole-group (``overall``) aggregates of ``value``.

    ``agg_func`` must be able to merge its own partial results, like sum or min. ``block`` splits
    each group into consecutive blocks of bounded size. Each block is a separate window partition,
    starting with an extra carry-over row that holds the aggregate of all preceding blocks.
    """
    values_df = df.withColumns({"_value": value, "_own": lit(True)})
    block_window = Window.partitionBy(*by).orderBy(block)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        values_df.groupBy(*by, block)
        .agg(agg_func("_value").alias("_part"))
        .select(
            *by,
            block,
            agg_func("_part").over(preceding_window).alias("_value"),
            agg_func("_part").over(full_window).alias("overall"),
        )
    )
    running_window = (
        Window.partitionBy(*by, block)
        .orderBy(asc_nulls_first("_own"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregates = {
        "running": agg_func("_value").over(running_window),
        "overall": first("overall").over(running_window),
    }
    combined_df = values_df.unionByName(carry_df, allowMissingColumns=True).withColumns(
        aggregates
    )
    return combined_df.filter("_own").drop("_value", "_own")


def running_total(
    df: DataFrame, weight: Column, *, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute ``running`` sums for any sort key, range partitioning large groups into blocks."""
    range_df = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds are sampled, so materialize the rows to keep the bounds stable across both reads.
    sums_df = running(
        materialize(range_df), F.sum, weight, by=by, block="_range", order_by=order_by
    )
    return sums_df.drop("_range")
