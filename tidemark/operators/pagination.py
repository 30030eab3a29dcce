"""Serving one page of an ordered window of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.literals import ntz

MICROSECOND = dt.timedelta(microseconds=1)
MAX_PER_PAGE = 500
SPANS = 4096  # equal time spans of a window whose rows are counted


def paginate(
    df: DataFrame,
    ts_col: str,
    since: dt.datetime | None,
    until: dt.datetime,
    order_by: Sequence[Column],
    page: int = 1,
    per_page: int = 50,
) -> DataFrame:
    """Rows with ``since < ts <= until`` sorted by ``order_by`` (which must begin with ``ts_col``,
    ascending, and end in a unique tie-break); returns the 1-based ``page`` with ``page_pos``,
    ``total``, ``total_pages = max(1, ceil(total / per_page))`` and ``has_more``.

    One pass counts the rows of equal spans of time. Only those spans that hold the page are
    then read and sorted, so a late page costs about as much as the first one.
    """
    if page < 1 or not 1 <= per_page <= MAX_PER_PAGE:
        raise ValueError(f"page must be >= 1 and per_page within 1..{MAX_PER_PAGE}")
    window = df.filter(F.col(ts_col) <= ntz(until))
    if since is not None:
        window = window.filter(F.col(ts_col) > ntz(since))
    start = since or window.agg(F.min(ts_col)).first()[0] or until
    width = max(1, -(-((until - start) // MICROSECOND) // SPANS))
    since_start = F.timestamp_diff("MICROSECOND", ntz(start), F.col(ts_col)).alias("_at")
    counts = sorted(tuple(row) for row in window.select(since_start).groupBy(F.expr(f"_at div {width}")).count().collect())
    ends = list(accumulate(count for _, count in counts))  # at most one a span
    total = ends[-1] if ends else 0
    total_pages = max(1, math.ceil(total / per_page))
    begin = (page - 1) * per_page
    held = [(number, end - count) for (number, count), end in zip(counts, ends) if end > begin and end - count < begin + per_page]
    first, last, skipped = (held[0][0], held[-1][0] + 1, held[0][1]) if held else (0, 0, begin)
    near = window.filter((F.col(ts_col) >= ntz(start + first * width * MICROSECOND))
                         & (F.col(ts_col) < ntz(start + last * width * MICROSECOND)))
    rows = near.orderBy(*order_by).offset(begin - skipped).limit(per_page)
    # At most per_page rows remain, so numbering them in one partition is cheap.
    position = F.row_number().over(Window.orderBy(*order_by))
    return rows.select(
        "*",
        position.alias("page_pos"),
        F.lit(total).cast("bigint").alias("total"),
        F.lit(total_pages).cast("int").alias("total_pages"),
        F.lit(page * per_page < total).alias("has_more"),
    )
