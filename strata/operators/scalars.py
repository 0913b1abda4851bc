"""Attaching whole-table statistics to every row.

A global aggregate (a total, a minimum, quantile breaks, a grid's bounds)
always has exactly one row.  ``with_scalars`` broadcasts that single row and
appends its columns to each row of the table: the broadcast is one row by
construction, so its size is bounded whatever the input volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (``df.agg(...)`` without grouping) to every row."""
    return df.crossJoin(F.broadcast(one_row))
