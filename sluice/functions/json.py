"""Reading values out of JSON text columns by path.

``details`` columns hold one JSON document per row. A missing path, a NULL
document or a malformed (for example truncated) document gives NULL, never
an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .casts import to_bigint, to_double


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_text(c: str | Column, path: str) -> Column:
    """Scalar at ``path`` (dotted, e.g. ``a.b.c``) as text; subtrees come back as compact JSON."""
    return F.get_json_object(_col(c), "$." + path)


def json_double(c: str | Column, path: str) -> Column:
    return to_double(json_text(c, path))


def json_bigint(c: str | Column, path: str) -> Column:
    return to_bigint(json_text(c, path))


# Fields of one entry of a flow's data-quality report. Counts are read as text
# first, so a count above 2^31 or a non-number does not spoil the entry.
EXPECTATION_ENTRY = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("dataset", T.StringType()),
            T.StructField("passed_records", T.StringType()),
            T.StructField("failed_records", T.StringType()),
        ]
    )
)


def json_array(c: str | Column, path: str, element_schema: T.ArrayType) -> Column:
    """Array at ``path`` parsed with ``element_schema``; NULL when absent or unreadable."""
    return F.from_json(json_text(c, path), element_schema)
