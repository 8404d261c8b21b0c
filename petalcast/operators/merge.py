"""Keyed merges with an explicit winner.

Spark has no row order, so "first row wins" is made explicit: each side carries a priority and a
deterministic tie-break, and ``row_number`` keeps the winner per key (planned as a per-key top-1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def merge_new_wins(new: DataFrame, stored: DataFrame, keys: list[str], ties: list[Column] | None = None) -> DataFrame:
    """Upsert: rows of ``new`` replace stored rows with the same key; other stored rows stay."""
    both = new.withColumn("_prio", F.lit(0)).unionByName(stored.withColumn("_prio", F.lit(1)), allowMissingColumns=True)
    return keep_first(both, keys, [F.col("_prio")] + (ties or [])).drop("_prio")


def merge_existing_wins(stored: DataFrame, new: DataFrame, keys: list[str], ties: list[Column] | None = None) -> DataFrame:
    """Insert if absent: stored rows keep their key; new rows only fill keys not yet stored."""
    both = stored.withColumn("_prio", F.lit(0)).unionByName(new.withColumn("_prio", F.lit(1)), allowMissingColumns=True)
    return keep_first(both, keys, [F.col("_prio")] + (ties or [])).drop("_prio")
