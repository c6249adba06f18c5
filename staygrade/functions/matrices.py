"""Convert wide numeric rows to NumPy. Spark converts one array faster than a hundred columns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from staygrade.functions.columns import quoted


def double_array_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression that packs the columns into one array of doubles."""
    return f"array({', '.join(f'CAST({quoted(name)} AS DOUBLE)' for name in columns)}) AS _numbers"


def to_column_matrix(rows: pa.ListArray, num_cols: int) -> np.ndarray:
    """Convert ``double_array_sql`` values to a (columns, rows) matrix. Nulls become NaN."""
    return np.ascontiguousarray(
        np.asarray(rows.flatten()).reshape(len(rows), num_cols).T
    )
