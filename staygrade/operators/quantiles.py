"""Exact quantiles and ranks for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module counts values
first, then uses a distributed cumulative sum of the counts to find each value's range of ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from staygrade.operators.ordering import running_total


def _cumulative_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    non_null_df = df.filter(col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*by, value_col).agg(F.sum(weight).alias("copies"))
    return running_total(counts_df, col("copies"), by=by, order_by=[value_col])


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute exact quantiles per group, with one column per named probability in ``probs``.

    Quantile p is at index ``p * (n - 1)`` of the sorted values, with linear interpolation.
    ``weight_col`` holds optional frequency weights. Groups with only null values are omitted.
    """
    counts_df = _cumulative_counts(
        df, by, value_col, col(weight_col) if weight_col else lit(1)
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("running") > index, col(value_col)))

    def quantile(p: float) -> Column:
        index = (col("overall") - 1) * float(p)
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    return counts_df.groupBy(*by).agg(
        *(quantile(p).alias(name) for name, p in probs.items())
    )


def centred_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Return each distinct value's rank within its group, minus the group's mean rank.

    Ties are assigned their average rank.
    """
    counts_df = _cumulative_counts(df, by, value_col, col(weight_col))
    rank = col("running") - (col("copies") + col("overall")) / 2
    return counts_df.select(*by, value_col, rank.alias(output_col))
