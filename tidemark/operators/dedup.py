"""Keeping one row per key, and numbering rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import checkpoint_root


def _top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    # row_number() == 1 is planned as a WindowGroupLimit, which also keeps only
    # the top row per key on the map side before the shuffle.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The greatest row per key under ``order_by`` (give descending columns)."""
    return _top_one(df, keys, order_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order_by`` (give ascending columns).
    Unlike ``dropDuplicates``, which row survives is defined."""
    return _top_one(df, keys, order_by)


def _sort_expr(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def sequence_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str,
    ranges: int | None = None,
) -> DataFrame:
    """Number rows 1..n within each group in ``order_cols`` order (a column
    name means ascending, nulls first); with no groups, number the whole input.

    Rows are range-partitioned on (groups, order) and numbered within each
    range; a range's offset for a group is the size of that group's part in
    the earlier ranges. A hot group is therefore spread over many ranges
    instead of landing in one task. There are as many ranges as the session has
    shuffle partitions, unless ``ranges`` is given.

    The range assignment is written once with ``checkpoint()`` (to the shared
    checkpoint folder): range bounds come from a sample, so numbering and
    range sizes must read the same materialised assignment.
    """
    checkpoint_root(df.sparkSession)
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [_sort_expr(c) for c in order_cols]
    sort_cols = [F.col(c).asc_nulls_first() for c in group_cols] + order
    ranged = df.repartitionByRange(ranges, *sort_cols).withColumn("_range", F.spark_partition_id())
    local_order = Window.partitionBy("_range", *group_cols).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(local_order)).checkpoint(eager=True)
    sizes = local.groupBy("_range", *group_cols).agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", *group_cols, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    if not group_cols:
        # one row per range: a proven bound, so it is broadcast
        offsets = F.broadcast(offsets)
    keys = [local["_range"] == offsets["_range"]] + [local[c].eqNullSafe(offsets[c]) for c in group_cols]
    numbered = local.join(offsets, keys).select(local["*"], offsets["_offset"])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_offset"
    )


def surrogate_keys(df: DataFrame, order_cols: Sequence[Column | str], name: str, ranges: int | None = None) -> DataFrame:
    """Number rows 1..N in ascending ``order_cols`` order (nulls first)."""
    return sequence_numbers(df, [], order_cols, name, ranges)
