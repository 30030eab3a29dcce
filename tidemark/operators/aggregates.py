"""Grouped measures. All use partial (map-side) aggregation, so a hot group
is pre-reduced in every task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rounded_mean(amount: Column, scale: int = 2) -> Column:
    """Mean of a decimal column rounded half-up to ``scale`` places.

    Spark averages decimal(p,s) into decimal(p+4,s+4), itself rounded half-up,
    and the second rounding goes to ``scale``; NULL when there are no values.
    """
    return F.round(F.avg(amount), scale)


def daily_measures(
    df: DataFrame,
    ts_col: str,
    dims: Sequence[str],
    amount_col: str,
    date_name: str = "revenue_date",
    count_name: str = "total_tickets",
    sum_name: str = "total_revenue",
    mean_name: str | None = "avg_ticket_price",
) -> DataFrame:
    """Per calendar day of ``ts_col`` and ``dims``: row count (NULL amounts
    included), exact sum and rounded mean of the non-NULL amounts."""
    measures = [F.count(F.lit(1)).alias(count_name), F.sum(amount_col).alias(sum_name)]
    if mean_name:
        measures.append(rounded_mean(F.col(amount_col)).alias(mean_name))
    return df.groupBy(F.to_date(ts_col).alias(date_name), *dims).agg(*measures)


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct attribute tuples, e.g. the members of a dimension."""
    return df.select(*cols).distinct()


def batch_row_counts(rows: DataFrame, batches: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows held per batch listed in ``batches``; 0 when none."""
    counts = rows.groupBy(batch_col).agg(F.count("*").alias("rows_loaded"))
    listed = batches.select(batch_col).distinct()
    return listed.join(counts, batch_col, "left").select(
        batch_col, F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded")
    )


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count: memory per group is fixed by ``rsd``."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantile sketch; each result is a value of the group
    with rank error at most n / ``accuracy``."""
    return F.percentile_approx(col, list(quantiles), accuracy)
