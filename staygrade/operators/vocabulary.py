"""Frequency counts and vocabularies for categorical and array columns."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from staygrade.functions.columns import column
from staygrade.operators.joins import lookup_join
from staygrade.operators.ordering import running_total
from staygrade.operators.projections import union_all

# Catch-all level that replaces rare levels.
OTHER = "Other"


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Return ``level`` and ``n_rows`` for each distinct non-null value of a column."""
    levels_df = df.select(column(col_name).alias("level")).filter("level IS NOT NULL")
    return levels_df.groupBy("level").agg(count("*").alias("n_rows"))


def level_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the levels of string columns, with each level's ``share`` of the non-null rows."""
    levels_df = df.unpivot([], list(columns), "column_name", "level").filter(
        "level IS NOT NULL"
    )
    counts_df = levels_df.groupBy("column_name", "level").agg(
        count("*").alias("n_rows")
    )
    # The totals have one row per column and reuse the shuffle from the counts.
    totals_df = broadcast(
        counts_df.groupBy("column_name").agg(F.sum("n_rows").alias("total"))
    )
    share = col("n_rows") / col("total")
    return (
        counts_df.join(totals_df, "column_name")
        .withColumn("share", share)
        .drop("total")
    )


def collapse_rare_levels(
    df: DataFrame, name: str, min_rows: int, other: str = OTHER
) -> DataFrame:
    """Replace levels that have fewer than ``min_rows`` rows with ``other``, preserving nulls."""
    frequent_df = value_counts(df, name).filter(col("n_rows") >= min_rows)
    lookup_df = frequent_df.select(
        col("level").alias(name), lit(True).alias("_frequent")
    )
    is_frequent_or_null = col("_frequent") | column(name).isNull()
    collapsed = when(is_frequent_or_null, column(name)).otherwise(other)
    return (
        lookup_join(df, lookup_df, [name], "left")
        .withColumn(name, collapsed)
        .drop("_frequent")
    )


def explode_elements(df: DataFrame, elements: Column, *keep: Column | str) -> DataFrame:
    """Explode an array into the ``keep`` columns, ``place`` (index) and non-null ``element``."""
    # A plain explode makes Spark add a size filter, which would parse a list string a second time.
    exploded_df = df.select(*keep, posexplode_outer(elements).alias("place", "element"))
    return exploded_df.filter("element IS NOT NULL")


def element_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Count the ``occurrences`` of each ``element`` and the rows that contain it (``n_rows``)."""
    # Concatenate each array with its distinct elements to compute both counts in one pass.
    elements = column(col_name)
    arrays_df = df.select(
        size(elements).alias("length"),
        concat(elements, array_distinct(elements)).alias("doubled"),
    )
    is_original = col("place") < col("length")
    return (
        explode_elements(arrays_df, col("doubled"), "length")
        .groupBy("element")
        .agg(
            count_if(is_original).alias("occurrences"),
            count_if(~is_original).alias("n_rows"),
        )
    )


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each array column's distinct elements with their counts and sorted ``position``."""
    counts_df = union_all(
        element_counts(df, name).withColumn("column_name", lit(name))
        for name in columns
    )
    ranked_df = running_total(
        counts_df, lit(1), by=["column_name"], order_by=["element"]
    )
    position = (col("running") - 1).alias("position")
    return ranked_df.select("column_name", "element", position, "occurrences", "n_rows")


def top_elements(
    df: DataFrame, col_name: str, order_by: Sequence[str], k: int
) -> dict[str, int]:
    """Return the ``k`` most frequent array elements with their counts, most frequent first.

    Ties are broken by first occurrence: by row, then by array index. ``order_by`` is a unique key
    made of any low-cardinality source columns followed by a row number.
    """
    *source_cols, row_no = order_by
    # Aggregate per source first: Spark uses a hash aggregate for the minimum of a number, but a
    # sort aggregate for the minimum of a struct.
    ranked_df = (
        explode_elements(df, column(col_name), *order_by)
        .groupBy("element", *source_cols)
        .agg(count("*").alias("size"), F.min(row_no).alias(row_no))
        .groupBy("element")
        .agg(F.sum("size").alias("size"), F.min(struct(*order_by)).alias("first_row"))
        .orderBy(desc("size"), "first_row")
    )
    # Elements still tied at rank k all come from the same array, which bounds this loop.
    limit = 2 * k
    while (
        len(head := ranked_df.take(limit)) == limit > 0
        and head[-1][1:] == head[k - 1][1:]
    ):
        limit *= 8

    sort_key_counts = Counter(row[1:] for row in head)
    tied_rows = {
        row.first_row[row_no] for row in head[:k] if sort_key_counts[row[1:]] > 1
    }
    arrays = df.filter(col(row_no).isin(tied_rows)).select(
        struct(*order_by), column(col_name)
    )
    arrays = dict(arrays.collect()) if tied_rows else {}

    def sort_key(row: Row) -> tuple:
        index = (
            arrays[row.first_row].index(row.element) if row.first_row in arrays else 0
        )
        return -row.size, row.first_row, index

    return {row.element: row.size for row in sorted(head, key=sort_key)[:k]}
