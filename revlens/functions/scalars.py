"""Attach the values of a one-row aggregate to every row of another DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(single: DataFrame) -> Column:
    """The only row of ``single`` as a struct, through a scalar subquery.

    ``single`` must hold at most one row (a global aggregate, or a
    ``limit(1)``); no rows gives a null struct. The subquery runs once and
    its value is shipped with the tasks, so no join or shuffle is planned.
    """
    return single.select(F.struct(*single.columns)).scalar()


def with_one_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row ``single`` added to each row."""
    row = one_row(single)
    return df.select("*", *[row[c].alias(c) for c in single.columns])
