"""Helpers for column names and small row-level expressions."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def disambiguate_names(names: Sequence[str]) -> list[str]:
    """Add numeric suffixes to distinct names that collide under Spark's case-insensitive matching.

    The first name in sorted order is unchanged, so the renaming is independent of column order.
    """
    reserved = {name.lower() for name in names}
    seen = set()
    renamed = {}
    for name in sorted(names):
        if name.lower() in seen:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            renamed[name] = next(
                alias for alias in candidates if alias.lower() not in reserved
            )
            reserved.add(renamed[name].lower())
        seen.add(name.lower())
    return [renamed.get(name, name) for name in names]


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return sum(when(condition, 1).otherwise(0) for condition in conditions)


def filter_elements(elements: Column, allowed: Sequence[str]) -> Column:
    """Filter an array to the allowed values, preserving order and duplicates."""
    return F.filter(elements, lambda element: element.isin(list(allowed)))


def seeded_hash(seed: int, namespace: str, key_cols: Sequence[str]) -> Column:
    """Return a uniform 64-bit hash of the seed, the namespace and the row's key columns.

    Unlike ``rand``, it is independent of row order and partitioning, so task retries produce the
    same values. Different namespaces give independent hashes.
    """
    return xxhash64(lit(f"{seed}:{namespace}"), *key_cols)
