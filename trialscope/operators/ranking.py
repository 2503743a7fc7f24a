"""Pick one row per key.

``first_per_key`` is the "row_number() = 1" idiom. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task sends at most
one row per key: a key that owns a third of all rows costs one row per task at
the exchange, not a third of the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``order`` must state null placement (``asc_nulls_last`` ...) and should end
    in a tie-break that makes the pick deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row, with ``n_rows``; null keys group together."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))
