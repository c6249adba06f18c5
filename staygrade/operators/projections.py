"""Narrow DataFrame transformations that require no shuffle."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import NumericType

from staygrade.functions.columns import column, quoted

_FLOATING = ("double", "float")


def require_columns(
    available: Collection[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, storing each row's source name in ``tag_col``."""
    return union_all(df.withColumn(tag_col, lit(name)) for name, df in dfs.items())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as a value larger than any other."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in _FLOATING
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns.

    Unlike with ``dropna``, the null checks are pushed down to the file scan.
    """
    dtypes = dict(df.dtypes)
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan({quoted(name)})" for name in columns if dtypes[name] in _FLOATING
    ]
    return df.filter(" AND ".join(predicates))


def null_above(df: DataFrame, columns: Sequence[str], limit: float) -> DataFrame:
    """Set values strictly above ``limit`` to null, rather than clipping them or dropping rows."""
    return df.withColumns(
        {name: when(column(name) <= limit, column(name)) for name in columns}
    )


def fill_nulls_from(df: DataFrame, col_name: str, fallback: Column) -> DataFrame:
    """Fill a column's nulls from another expression."""
    return df.withColumn(col_name, coalesce(column(col_name), fallback))


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order. Dates and booleans are not included."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def select_numeric(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Select the numeric columns and those named in ``keep``."""
    selected_cols = {*numeric_columns(df), *keep}
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name in selected_cols)
    )


def fill_constant(
    df: DataFrame, value: float = 0, exclude: Collection[str] = ()
) -> DataFrame:
    """Replace null and NaN with ``value`` in every numeric column not in ``exclude``."""
    return df.fillna(value, [quoted(name) for name in numeric_columns(df, exclude)])


def long_form(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, with ``keep`` as ID columns."""
    values = [
        expr(f"CAST({quoted(name)} AS DOUBLE) AS {quoted(name)}") for name in columns
    ]
    return df.select(*keep, *values).unpivot(list(keep), None, "column_name", "value")
