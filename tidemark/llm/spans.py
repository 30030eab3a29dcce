"""Finding spans of text with regular expressions, in Spark's own functions.

Spark returns the matches of a pattern but not where they are. Splitting the text by the
same pattern gives the gaps between them, and running sums of both give the positions.
Only gaps' and matches' lengths are shuffled, never the texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """A kind of span: ``pattern`` is only tried on texts that match ``needs``."""

    name: str
    pattern: str
    needs: str
    group: int = 0  # the part of the match that ``value`` holds


def find_spans(rows: DataFrame, kinds: list[Kind], context: int = 0, wanted: Column | None = None) -> DataFrame:
    """All matches of each kind in ``text``, leftmost first and without overlap.

    ``rows`` has a unique long ``row``. Every row gives at least one output row with its
    other columns; ``kind`` is null if nothing matched. ``number`` is the kind's place in
    the list, ``start`` and ``end`` count code points, ``value`` is the match or its group,
    and ``before`` the ``context`` characters ahead of it. ``wanted`` is an array of the
    kinds' names to look for in a row; all by default.
    """
    text = F.coalesce("text", F.lit(""))
    others = [name for name in rows.columns if name != "text"]

    def tried(kind: Kind) -> Column:
        due = text.rlike(kind.needs)
        return due if wanted is None else F.array_contains(wanted, kind.name) & due

    none = F.array().cast("array<string>")
    matched = rows.select(*others, text.alias("text"), *(
        F.when(tried(kind), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none).alias(f"found_{i}")
        for i, kind in enumerate(kinds)))
    # Kinds follow each other in one running sum, each adding the whole text's length.
    earlier = [sum((F.when(F.size(f"found_{j}") > 0, 1).otherwise(0) for j in range(i)), F.lit(0)) for i in range(len(kinds))]
    parts = [_pieces(kind, i, earlier[i], context) for i, kind in enumerate(kinds)]
    empty = F.filter(F.array(F.struct(*(F.lit(None).cast(t).alias(n) for n, t in (
        ("number", "int"), ("at", "int"), ("gap", "int"), ("size", "int"), ("value", "string"), ("before", "string"),
        ("earlier", "int"))))), lambda _: F.lit(False))
    pieces = matched.select(*others, F.char_length("text").cast("long").alias("length"),
                            F.explode_outer(F.concat(*(F.coalesce(part, empty) for part in parts))).alias("part"))
    window = Window.partitionBy("row").orderBy("part.number", "part.at")
    end = F.sum(F.col("part.gap").cast("long") + F.col("part.size")).over(window) - F.col("part.earlier") * F.col("length")
    names = F.array(*(F.lit(kind.name) for kind in kinds))
    placed = pieces.withColumn("end", end)
    # The gap after the last match is no span, but keeps a row without other parts.
    is_span = F.col("part.value").isNotNull()
    return placed.select(*others, F.when(is_span, F.get(names, F.col("part.number"))).alias("kind"), "part.number",
                         (F.col("end") - F.col("part.size")).alias("start"), "end", "part.value", "part.before")


def _pieces(kind: Kind, number: int, earlier: Column, context: int) -> Column:
    """The gaps before each match and after the last, with the match that follows; null without any."""
    found = F.col(f"found_{number}")
    values = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found

    def piece(gap: Column, at: Column) -> Column:
        return F.struct(F.lit(number).alias("number"), at.alias("at"), F.char_length(gap).alias("gap"),
                        F.coalesce(F.char_length(F.get(found, at)), F.lit(0)).alias("size"),
                        F.get(values, at).alias("value"), F.right(gap, F.lit(context)).alias("before"),
                        earlier.alias("earlier"))

    return F.when(F.size(found) > 0, F.transform(F.split("text", kind.pattern, -1), piece))


def joined_spans(keep: Column) -> Column:
    """Aggregate: spans as ``kind:start:end``, by start and then the kinds' order, comma-joined."""
    found = F.collect_list(F.when(keep, F.struct("start", "number", "end", "kind")))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
