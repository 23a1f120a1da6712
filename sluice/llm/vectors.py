"""Vector columns: rows fit for arithmetic, and Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and has finite entries only."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return rows.filter(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def common_length(rows: DataFrame, column: str) -> int:
    """Length of most vectors, of equally frequent ones the larger; 0 without rows."""
    first = rows.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return first["d"] if first else 0


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists all have the same length, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
