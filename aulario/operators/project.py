"""Projection of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each exactly once per row.

    Predicate pushdown copies a projected expression into any filter that references it. The
    optimizer does not inline expressions through a generator, so the columns are emitted by one.
    """
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*aliased))))
