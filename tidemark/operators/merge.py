"""Merges of a batch into a table, expressed as joins and unions.

Parquet tables have no MERGE, so each merge returns the new table contents,
which callers write as a new snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.literals import ntz


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose business key columns are all present."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def exclude_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is not in ``values``; like SQL NOT IN, NULLs go too."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def high_water_filter(source: DataFrame, target: DataFrame | None, col: str) -> DataFrame:
    """Source rows with ``col`` strictly after the target's greatest value.

    A missing or empty target selects everything. The mark is one scalar read
    from the target, applied as a literal so the Parquet scan skips row groups
    below it.
    """
    mark = high_water_mark(target, col)
    if mark is None:
        return source
    return source.filter(F.col(col) > (ntz(mark) if isinstance(mark, dt.datetime) else F.lit(mark)))


def high_water_mark(target: DataFrame | None, col: str):
    """Greatest value of ``col`` in the target, or None when it has no rows."""
    if target is None:
        return None
    return target.agg(F.max(col)).first()[0]


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched target rows whole by source rows, insert new ones,
    delete nothing. ``source`` must be unique per key."""
    if target is None:
        return source
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_insert_new(
    target_keys: DataFrame | None,
    source: DataFrame,
    key: str,
    unit_order: Sequence[Column],
) -> DataFrame:
    """First-wins insert: the source rows whose key is not already in
    ``target_keys`` and whose load unit is the first (under ``unit_order``)
    holding that key; every row of that unit with the key is kept. Rows with a
    NULL key always pass, since NULL never matches.
    """
    unit = F.struct(*unit_order)
    # Rows without a key are grouped by their own unit, so they pass and form no large group.
    # Struct ordering puts NULL fields first, so a NULL file is the earliest unit.
    first_unit = F.min(unit).over(Window.partitionBy(key, F.when(F.col(key).isNull(), unit)))
    winners = source.withColumn("_first", first_unit).filter(unit.eqNullSafe(F.col("_first"))).drop("_first")
    if target_keys is None:
        return winners
    return winners.join(target_keys.select(key).filter(F.col(key).isNotNull()), key, "left_anti")
