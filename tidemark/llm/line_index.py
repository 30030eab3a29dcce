"""Removing lines that many documents share, and taking documents back out of the counts.

An index keeps, for every different line, in how many documents it stands. These exact
counts decide. Cuckoo filters hold the lines that are common at the moment, in shards of
bounded size. They sift the lines of documents before anything is shuffled, so that only
lines which are almost surely common are looked up in the counts. Unlike Bloom filters
they can forget a line again: a line enters its shard when its count reaches the limit
and leaves it when removed documents take the count below.

Lines count as equal if they agree after stripping white space (blank, tab, line feed,
vertical tab, form feed, carriage return) from both ends and lower-casing A-Z. They are
told apart by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.common import map_batches, read_texts, written
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_snapshot, write_snapshot

MIN_DOCUMENTS = 10
BUCKETS, SLOTS = 1 << 17, 4  # of one shard: 1 MB
SHARD_LINES = BUCKETS * SLOTS // 2  # common lines of a shard on average, at most
PROBED_SHARDS = 64  # lines of further shards are looked up without sifting
SALTS = 16
KEY = "high long, low long"


def line_keys(text: bytes | None) -> list[bytes]:
    """The 128-bit hash of every line of a text in order; empty for lines without characters."""
    stripped = [line.strip().lower() for line in (text or b"").split(b"\n")]  # ASCII only, as these are bytes
    return [xxhash.xxh3_128_digest(line) if line else b"" for line in stripped]


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _halves(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)


def _places(high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and both possible buckets of keys. Either bucket follows from the other."""
    bits = high.view(np.uint64)
    prints = (bits & np.uint64(0xFFFF)).astype(np.int64)
    prints += prints == 0  # zero marks a free slot
    first = (bits >> np.uint64(16)).astype(np.int64) & (BUCKETS - 1)
    return prints, first, first ^ _step(prints)


def _step(prints):
    return (prints * 0x5BD1E995 >> 7) & (BUCKETS - 1)


def update_filter(table: np.ndarray, high: np.ndarray, present: np.ndarray) -> None:
    """Add keys to a shard's ``table``, or take out those that are no longer ``present``."""
    for mark, first, second, enters in zip(*(part.tolist() for part in (*_places(high), present))):
        if not enters:
            bucket = first if mark in table[first] else second
            table[bucket, np.flatnonzero(table[bucket] == mark)[0]] = 0
            continue
        bucket = first if not table[first].all() else second
        for turn in range(1000):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                break
            slot = turn % SLOTS  # a full bucket's fingerprint moves to its other bucket
            mark, table[bucket, slot] = int(table[bucket, slot]), mark
            bucket ^= _step(mark)
        else:
            raise OverflowError("a filter shard is full")


def _updated_filters(shard_key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    table = np.zeros((BUCKETS, SLOTS), dtype=np.uint16)
    if len(old):
        table = np.frombuffer(old["cells"].iloc[0], dtype=np.uint16).reshape(BUCKETS, SLOTS).copy()
    update_filter(table, changes["high"].to_numpy(np.int64), changes["present"].to_numpy(bool))
    return pd.DataFrame({"shard": [shard_key[0]], "cells": [table.tobytes()]})


class LineIndex:
    """Counts of the documents that hold each line, kept in ``folder``.

    Documents have a string column ``text``; null and empty texts are one empty line. Every
    row is a document of its own, also if rows repeat. Each ``add`` and ``remove`` writes new
    snapshots and readers go on with the former ones until both are complete.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents

    def add(self, documents: DataFrame) -> None:
        """Count the lines of new documents."""
        self._change(documents, 1)

    def remove(self, documents: DataFrame) -> None:
        """Take documents out that were added before, so that their lines count no more."""
        self._change(documents, -1)

    def _state(self) -> tuple[DataFrame | None, DataFrame | None, int]:
        """Counts, filters and number of shards that were written together."""
        state = read_snapshot(self.spark, f"{self.folder}/state")
        if state is None:
            return None, None, 0
        counts, filters, shards = state.first()
        return self.spark.read.parquet(counts), self.spark.read.parquet(filters), shards

    def _change(self, documents: DataFrame, sign: int) -> None:
        def lines(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys = _halves([key for text in _texts(batch) for key in set(line_keys(text)) if key])
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(np.full(len(keys), sign))], ["high", "low", "change"])

        counts, filters, shards = self._state()
        changed = map_batches(documents.select("text"), lines, f"{KEY}, change long").withColumn("before", F.lit(0).cast("long"))
        if counts is not None:
            changed = changed.union(counts.select("high", "low", F.lit(0).cast("long"), "documents"))
        totals = changed.groupBy("high", "low").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
        totals = totals.select("high", "low", "before", F.greatest(F.col("before") + F.col("change"), F.lit(0)).alias("documents"))
        # Lines without documents stay until the next change, which has to see that they left.
        counts_path = write_snapshot(totals.where("before > 0 OR documents > 0"), f"{self.folder}/counts")
        counts = self.spark.read.parquet(counts_path)

        common, was_common = (F.col(name) >= self.min_documents for name in ("documents", "before"))
        n_common, needed = counts.where(common).count(), 1
        while needed * SHARD_LINES < n_common:
            needed *= 2
        if filters is None or needed > shards:  # more shards: all filters are made anew
            shards, changes = needed, counts.where(common)
            filters = self.spark.createDataFrame([], "shard long, cells binary")
        else:
            changes = counts.where(common != was_common)
        by_shard = changes.select(F.pmod("low", F.lit(shards)).alias("shard"), "high", common.alias("present"))
        updated = filters.groupBy("shard").cogroup(by_shard.groupBy("shard")).applyInPandas(
            _updated_filters, "shard long, cells binary")
        filters_path = write_snapshot(updated, f"{self.folder}/filters")
        write_snapshot(self.spark.createDataFrame([(counts_path, filters_path, shards)], "counts string, filters string, shards long")
                       .coalesce(1), f"{self.folder}/state")

    def clean(self, documents: DataFrame) -> DataFrame:
        """``documents`` with their texts freed of common lines, and ``n_lines`` and ``n_dropped``.

        The other lines stay as they are, joined by line feeds. Columns named ``n_lines`` or
        ``n_dropped`` are replaced; all others are kept. Documents need not be in the index.
        """
        counts, filters, shards = self._state()
        documents = documents.drop("n_lines", "n_dropped")
        if counts is None:
            counts = self.spark.createDataFrame([], f"{KEY}, documents long")
        suspects = self._suspects(documents, filters, shards)
        # A line of very many documents is spread over several tasks.
        common = counts.where(F.col("documents") >= self.min_documents).select(
            "high", "low", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        found = suspects.withColumn("salt", F.pmod("hash", F.lit(SALTS)).cast("int")).join(common, ["high", "low", "salt"])
        dropped = written(found.groupBy("hash", "size").agg(F.collect_set(F.struct("high", "low")).alias("lines")), "common-lines")
        others = [name for name in documents.columns if name != "text"] or [F.lit(True).alias("present")]
        rows = documents.select(F.struct(*others).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
        matched = rows.join(dropped, (F.xxhash64("text") == F.col("hash")) & (F.octet_length("text") == F.col("size")), "left")
        return _without_lines(matched.select("row", "text", "lines")).select(
            *(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in documents.columns),
            "n_lines", "n_dropped")

    def _suspects(self, documents: DataFrame, filters: DataFrame | None, shards: int) -> DataFrame:
        """Lines that the filters take for common, with hash and size of their text."""
        probed = min(shards, PROBED_SHARDS)
        tables = np.zeros((max(probed, 1), BUCKETS, SLOTS), dtype=np.uint16)
        if filters is not None:
            for shard, cells in filters.where(F.col("shard") < probed).toLocalIterator():
                tables[shard] = np.frombuffer(cells, dtype=np.uint16).reshape(BUCKETS, SLOTS)
        shared = self.spark.sparkContext.broadcast(tables)  # of bounded size

        def sift(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [{key for key in line_keys(text) if key} for text in _texts(batch)]
            keys = _halves([key for keys in found for key in keys])
            of_text = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
            high, low = np.ascontiguousarray(keys[:, 0]), keys[:, 1]
            shard = low % max(shards, 1)
            prints, first, second = _places(high)
            inside = np.minimum(shard, len(shared.value) - 1)
            hit = ((shared.value[inside, first] == prints[:, None]) | (shared.value[inside, second] == prints[:, None])).any(axis=1)
            hit |= shard >= len(shared.value)
            chosen = pa.array(of_text[hit])
            return pa.RecordBatch.from_arrays(
                [batch.column("hash").take(chosen), batch.column("size").take(chosen), pa.array(high[hit]), pa.array(low[hit])],
                ["hash", "size", "high", "low"])

        texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
        return map_batches(texts.select("text", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")), sift,
                           f"hash long, size int, {KEY}").dropDuplicates()


def _without_lines(matched: DataFrame) -> DataFrame:
    """Drop the lines in ``lines`` from ``text`` and count."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(_texts(batch), batch.column("lines").to_pylist()):
                lines = text.split(b"\n")
                kept = lines
                if dropped:
                    common = {np.array([key["high"], key["low"]], dtype="<i8").tobytes() for key in dropped}
                    kept = [line for line, key in zip(lines, line_keys(text)) if key not in common]
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], ["row", "text", "n_lines", "n_dropped"])

    schema = StructType([matched.schema["row"], matched.schema["text"], StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    return matched.mapInArrow(clean, schema)


def common_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    documents = read_texts(spark, tables_dir).select("doc_id", "text")
    index = LineIndex(spark, scratch_dir(spark, "line-index"))
    index.add(documents)
    return index.clean(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
