"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, keep: list, array: Column, name: str) -> DataFrame:
    """One row per element of ``array`` with the ``keep`` columns; empty or NULL arrays give none.

    The arrays passed here never hold NULL elements. Written as an outer
    explode plus a NULL filter on the generated column: a plain explode makes
    the optimizer derive filters on the array expression itself, and constraint
    inference over the large identifier and tag expressions takes seconds.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())
