"""Casts that turn unreadable text into NULL instead of failing the job.

Rules decide on bad values (a NULL count fails ``count > 0``); an ANSI cast
error would stop the job before any rule could see the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column) -> Column:
    """Text to 32-bit integer; NULL when it is not an integer in range."""
    return _col(c).try_cast("int")


def to_bigint(c: str | Column) -> Column:
    """Text to 64-bit integer; NULL when it is not an integer in range."""
    return _col(c).try_cast("bigint")


def to_double(c: str | Column) -> Column:
    """Text to double; NULL when it is not a number."""
    return _col(c).try_cast("double")
