"""Column-name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Any run of characters that are not letters or digits (Unicode-aware).
_NON_WORD = re.compile(r"[\W_]+")


def snake_case(name: str) -> str:
    """Lower case, every run of characters other than letters and digits as one underscore, no edge underscores."""
    return _NON_WORD.sub("_", name.lower()).strip("_")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; two columns mapping to one name is an error."""
    new = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if not n:
            raise ValueError(f"column {old!r} has no letters or digits")
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)
