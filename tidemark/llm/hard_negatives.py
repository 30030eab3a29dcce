"""Hard negatives: vectors of another label that are close to an anchor, yet not too close.

Candidates are stored in blocks along a Hilbert curve, so that a block's vectors lie near
each other. Each block carries a zone map: the least and greatest value of every dimension.
Interval arithmetic on it bounds the scores that an anchor can reach in the block, and only
blocks that can still change the anchor's result have their vectors read and scored.

All anchors are held against all blocks, a bounded number of anchors at a time. Where vectors
spread evenly in many dimensions, the bounds are wide and few blocks can be left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, written
from tidemark.session import scratch_dir

SCALE = 256
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
SLAB = 8192  # anchors that a task holds at once
CHUNK = 512  # anchors scored against a block at once
NONE = -(1 << 62)  # below any score
MAX_COMPONENT = 1 << 20
BLOCK = "vectors binary, ids binary, labels binary, low binary, high binary"


def curve_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row's cell on the Hilbert curve through a grid of 2**bits cells a side.

    The coordinates are reflected and swapped level by level, as J. Skilling describes in
    "Programming the Hilbert curve" (2004), and their bits then interleaved.
    """
    axes = list(cells.astype(np.int64).T.copy())
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(axes)):
            set_here = (axes[i] >> level) & 1 == 1
            swapped = np.where(set_here, 0, (axes[0] ^ axes[i]) & below)
            axes[i] = axes[i] ^ swapped
            axes[0] = axes[0] ^ np.where(set_here, below, swapped)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    position = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | ((axis ^ flips) >> level) & 1
    return position


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` (its hash) and ``vector``: components times 256, rounded down.

    Rows with a null id, label, vector or component, or one that is no finite number, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _packed(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """A batch of vectors as one block, by ascending id, with exactly ``width`` components each."""
    lists = batch.column("vector")
    starts = np.asarray(lists.offsets)
    of, flat = np.repeat(np.arange(len(batch)), np.diff(starts)), np.asarray(lists.flatten())
    at = np.arange(len(flat)) + starts[0] - starts[of]
    rows = np.zeros((len(batch), width))
    rows[of[at < width], at[at < width]] = flat[at < width]
    order = np.argsort(np.asarray(batch.column("vec_id")), kind="stable")
    parts = [rows[order], *(np.asarray(batch.column(name), dtype=np.int64)[order] for name in ("vec_id", "label")),
             rows.min(axis=0), rows.max(axis=0)]
    return pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in parts], ["vectors", "ids", "labels", "low", "high"])


def candidate_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Candidates stored block by block along the curve, and the number of their dimensions.

    The curve runs through the dimensions that vary most. Ids part equal vectors, so many of
    them still spread over several blocks and tasks.
    """
    spread = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("variance")).collect()  # one row a dimension
    if any(max(-row.low, row.high) > MAX_COMPONENT for row in spread):
        raise ValueError(f"components must not exceed {MAX_COMPONENT // SCALE}, or scores would not be exact")
    width = len(spread)
    chosen = sorted(spread, key=lambda row: (-row.variance, row["at"]))[:CURVE_DIMENSIONS]
    at, low, high = (np.array([row[name] for row in chosen], dtype=np.int64) for name in ("at", "low", "high"))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("vector").to_pylist()
        values = np.array([[row[i] if i < len(row) else 0 for i in at] for row in lists]).reshape(len(lists), len(at))
        cells = np.clip((values - low) * (1 << CURVE_BITS) // np.maximum(high - low + 1, 1), 0, (1 << CURVE_BITS) - 1)
        position = curve_positions(cells, CURVE_BITS) if len(at) else np.zeros(len(lists), dtype=np.int64)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(position)], [*batch.schema.names, "position"])

    placed = written(map_batches(vectors, place, "vec_id long, label long, vector array<long>, position long"), "placed")
    ordered = placed.repartitionByRange("position", "vec_id").sortWithinPartitions("position", "vec_id").drop("position")
    return written(map_batches(ordered, lambda batch: _packed(batch, width), BLOCK), "blocks"), width


class Block:
    """Candidates of one block, as arrays. The vectors are only read when they are needed."""

    def __init__(self, row: dict):
        self.row = row
        self.ids, self.labels = (np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "labels"))
        self.low, self.high = (np.frombuffer(row[name]) for name in ("low", "high"))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have with a vector in this block."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low + down @ self.high, up @ self.high + down @ self.low

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors @ np.frombuffer(self.row["vectors"]).reshape(len(self.ids), -1).T).astype(np.int64)


class Best:
    """The best ``size`` candidates of each anchor so far: higher scores first, ties by smaller id."""

    def __init__(self, anchors: int, size: int):
        self.scores = np.full((anchors, size), NONE)
        self.ids = np.zeros((anchors, size), dtype=np.int64)

    def add(self, which: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in a block's ``scores`` of the anchors ``which``, where ``allowed``; ``ids`` ascend."""
        size = min(self.scores.shape[1], len(ids))
        keys = np.where(allowed, scores * len(ids) + np.arange(len(ids))[::-1], NONE)
        top = np.argpartition(keys, len(ids) - size, axis=1)[:, len(ids) - size :]
        found = np.where(np.take_along_axis(keys, top, 1) > NONE, np.take_along_axis(scores, top, 1), NONE)
        scores, ids = np.hstack([self.scores[which], found]), np.hstack([self.ids[which], ids[top]])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[which], self.ids[which] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor number, score and id of every entry."""
        anchor, entry = np.nonzero(self.scores > NONE)
        return anchor, self.scores[anchor, entry], self.ids[anchor, entry]


def _positives(anchors: Block, count: int) -> Callable[[Iterator[Block]], list]:
    vectors = np.frombuffer(anchors.row["vectors"]).reshape(len(anchors.ids), -1)

    def search(blocks: Iterator[Block]) -> list:
        best = Best(len(vectors), count)
        for block in blocks:
            labelled = np.flatnonzero(np.isin(anchors.labels, block.labels))
            reachable = labelled[block.bounds(vectors[labelled])[1] >= best.scores[labelled, -1]]
            for which in np.split(reachable, range(CHUNK, len(reachable), CHUNK)):
                allowed = (anchors.labels[which, None] == block.labels) & (anchors.ids[which, None] != block.ids)
                best.add(which, block.scores(vectors[which]), allowed, block.ids)
        anchor, scores, ids = best.rows()
        return [anchor, np.zeros(len(anchor), dtype=np.int64), scores, ids]

    return search


def _negatives(anchors: Block, windows: list[tuple[np.ndarray, np.ndarray]], count: int) -> Callable[[Iterator[Block]], list]:
    """``windows`` has the least and greatest score of each anchor's first, second ... positive."""
    vectors = np.frombuffer(anchors.row["vectors"]).reshape(len(anchors.ids), -1)

    def search(blocks: Iterator[Block]) -> list:
        best = [Best(len(vectors), count) for _ in windows]
        for block in blocks:
            least, greatest = block.bounds(vectors)
            due = [(low <= high) & (least <= high) & (greatest >= np.maximum(low, found.scores[:, -1]))
                   for (low, high), found in zip(windows, best)]
            reachable = np.flatnonzero(np.any(due, axis=0))
            for which in np.split(reachable, range(CHUNK, len(reachable), CHUNK)):
                scores = block.scores(vectors[which])
                other = anchors.labels[which, None] != block.labels
                for (low, high), found, needed in zip(windows, best, due):
                    some = needed[which]
                    here = scores[some]
                    inside = other[some] & (here >= low[which][some, None]) & (here <= high[which][some, None])
                    hit = inside.any(axis=1)
                    found.add(which[some][hit], here[hit], inside[hit], block.ids)
        parts = [found.rows() for found in best]
        window = np.repeat(np.arange(len(parts)), [len(anchor) for anchor, _, _ in parts])
        anchor, scores, ids = (np.concatenate(column) for column in zip(*parts))
        return [anchor, window, scores, ids]

    return search


def _searched(blocks: DataFrame, search: Callable[[Iterator[Block]], list], count: int) -> DataFrame:
    """The ``count`` best candidates of every anchor and window over all blocks, with their ``rank``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = search(Block(row) for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["anchor", "window", "score", "id"])

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (blocks.mapInArrow(run, "anchor long, window long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """The best ``negatives`` for each of an anchor's best ``positives``.

    Both tables have ``vec_id``, ``label`` and ``embedding``; rows without a whole vector and
    label take no part. A score is the inner product of vectors in steps of 1/256. Positives
    have the anchor's label and another id. Negatives have another label and score between
    ``low_percent`` and ``high_percent`` of the positive. Higher scores come first, ties by
    smaller id. Components that a vector lacks count as zero.
    """
    spark = vectors.sparkSession
    blocks, width = candidate_blocks(whole_vectors(vectors))
    whole = written(whole_vectors(anchors), "anchors")
    slabs = -(-whole.count() // SLAB)
    path = scratch_dir(spark, "hard-negatives") + "/data"
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    empty.write.parquet(path)
    for slab in range(slabs):
        some = whole.where(F.pmod(F.xxhash64("vec_id"), F.lit(slabs)) == slab).toArrow().combine_chunks()  # about SLAB rows
        for batch in some.to_batches():
            held = Block(_packed(batch, width).to_pylist()[0])
            found = _searched(blocks, _positives(held, positives), positives).toArrow()
            rank, anchor = np.asarray(found["rank"]) - 1, np.asarray(found["anchor"])
            scores = np.full((positives, len(held.ids)), -1)  # a negative score has an empty window
            scores[rank, anchor] = np.asarray(found["score"])
            windows = [(-(-low_percent * row // 100), high_percent * row // 100) for row in scores]
            named = spark.createDataFrame(pa.table({
                "anchor": anchor, "window": rank.astype(np.int64), "anchor_id": held.ids[anchor], "positive_id": found["id"],
                "positive_score": found["score"]}))
            result = _searched(blocks, _negatives(held, windows, negatives), negatives).join(named, ["anchor", "window"])
            result.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                          F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)
