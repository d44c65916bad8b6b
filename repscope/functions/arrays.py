"""Exploding computed arrays without re-computing them.

``explode`` and ``posexplode`` make Catalyst infer a ``size(array) > 0``
filter and push it below the projection that computes the array, which copies
the whole computation (tokeniser, matcher, scorer) into the filter and runs it
twice per row.  The outer variants infer nothing; their null rows are then
dropped by a filter on the generated column, which cannot be pushed further.
Arrays exploded here never hold null elements, so the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_list(df: DataFrame, array: Column | str, alias: str, *keep: Column | str) -> DataFrame:
    """One row per element of ``array`` (none for an empty array), keeping
    ``keep`` columns (all columns when none are given)."""
    cols = list(keep) if keep else ["*"]
    return df.select(*cols, F.explode_outer(array).alias(alias)).where(F.col(alias).isNotNull())


def posexplode_list(df: DataFrame, array: Column | str, pos: str, alias: str, *keep: Column | str) -> DataFrame:
    """Like :func:`explode_list`, also giving each element's 0-based position."""
    cols = list(keep) if keep else ["*"]
    return df.select(*cols, F.posexplode_outer(array).alias(pos, alias)).where(F.col(pos).isNotNull())
