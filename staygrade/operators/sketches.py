"""Approximate aggregates whose memory use and shuffle size do not grow with the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType

from staygrade.functions.columns import column, quoted
from staygrade.operators.projections import long_form, union_all, union_tagged
from staygrade.session import create_local_df

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 4000
# 2 ** 14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Tracking this many items bounds the error of each count to 1/4500 of the total.
TRACKED_ITEMS = 10_000
# Number of tasks that merge per-partition sketches before the final merge.
_MERGE_TASKS = 64


def approx_quantiles(
    df: DataFrame, by: Sequence[str], col_name: str, probs: Sequence[float]
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate ``quantiles`` of each group.

    ``quantiles`` holds one observed value per probability in ``probs``.
    """
    points = ", ".join(f"{p!r}D" for p in probs)
    sketch = expr(
        f"percentile_approx({quoted(col_name)}, array({points}), {QUANTILE_ACCURACY})"
    )
    return df.groupBy(*by).agg(
        count(quoted(col_name)).alias("n_rows"), sketch.alias("quantiles")
    )


def approx_quantiles_by_column(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    """Compute ``approx_quantiles`` for several columns in one pass, one row per ``column_name``."""
    return approx_quantiles(long_form(df, columns), ["column_name"], "value", probs)


def approx_distinct(
    dfs: Mapping[str, DataFrame], columns: Sequence[str], overall_scope: str
) -> DataFrame:
    """Compute ``n_values`` and ``approx_distinct`` per ``scope`` and ``column_name``.

    Each named DataFrame is a scope. ``overall_scope`` labels their union, which needs no extra
    pass because sketches are mergeable. Array columns are counted by element.
    """

    def build_sketches(df: DataFrame) -> DataFrame:
        array_cols = [
            name for name in columns if isinstance(df.schema[name].dataType, ArrayType)
        ]
        tables = [
            df.select(explode_outer(column(name)).alias(name)) for name in array_cols
        ]
        tables.append(
            df.selectExpr(*(quoted(name) for name in columns if name not in array_cols))
        )
        return union_all(_distinct_sketches(table) for table in tables if table.columns)

    return (
        union_tagged({scope: build_sketches(df) for scope, df in dfs.items()}, "scope")
        .withColumn("scope", explode(array("scope", lit(overall_scope))))
        .groupBy("scope", "column_name")
        .agg(
            F.sum("summary.n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias(
                "approx_distinct"
            ),
        )
    )


def _distinct_sketches(df: DataFrame) -> DataFrame:
    # Hash values first, because the HLL sketch does not support doubles and ignores empty strings.
    template = """named_struct('n_values', count({0}), 'sketch',
        hll_sketch_agg(if({0} IS NULL, NULL, xxhash64({0})), {1})) AS {0}"""
    aggs = (
        expr(template.format(quoted(name), DISTINCT_PRECISION)) for name in df.columns
    )
    # Add an all-null row so that empty input still yields sketches. It does not affect the counts.
    padded_df = union_all([df, df.sparkSession.range(0, 1, numPartitions=1).select()])
    return (
        _group_by_merge_bucket(padded_df)
        .agg(*aggs)
        .drop("_lane")
        .unpivot([], None, "column_name", "summary")
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("_lane", spark_partition_id() % _MERGE_TASKS).groupBy("_lane")


def approx_top_values(df: DataFrame, col_name: str, k: int) -> DataFrame:
    """Estimate the ``k`` most frequent values of a string column, returning ``rank``, the value,
    ``approx_count`` and the exact ``total`` of non-null values."""
    values_df = df.selectExpr(f"{quoted(col_name)} AS value").filter(
        "value IS NOT NULL"
    )
    sketches_df = _group_by_merge_bucket(values_df).agg(
        expr(f"approx_top_k_accumulate(value, {TRACKED_ITEMS})").alias("sketch"),
        count("*").alias("size"),
    )
    estimate_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_ITEMS}), {k})"
    )
    summary = (
        sketches_df.groupBy(lit("all")).agg(expr(estimate_sql), F.sum("size")).first()
    )
    top_k, total = (dict(summary[1]), summary[2]) if summary else ({}, 0)
    if len(top_k) < k and sum(top_k.values()) != total:
        # The sketch omits values too rare to rank, so fill the remaining slots with any of them.
        remaining_df = values_df.filter(~col("value").isin(list(top_k))).distinct()
        top_k.update(
            (value, 1)
            for (value,) in remaining_df.orderBy("value").take(k - len(top_k))
        )
    ranked = sorted(top_k.items(), key=lambda item: (-item[1], item[0]))
    rows = [(rank, *item, total) for rank, item in enumerate(ranked, 1)]
    schema = f"rank int, {quoted(col_name)} string, approx_count long, total long"
    return create_local_df(df.sparkSession, rows, schema)
