"""Benchmark decontamination: documents that contain benchmark items, also edited ones.

Three-word seeds that are rare for their item lead from documents to items. Around each
seed, a Smith-Waterman alignment of the words scores how much of the item is there. The
benchmark is taken in blocks of bounded size, and every block is held against all
documents, which stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, hashed_words, read_texts, text_of_each

SEED_WORDS = 3
COMMON = 4.0  # a seed is rare if it is in at most so many times the documents of its item's median seed
MIN_SCORE = 0.4  # share of the best possible alignment score from which an item counts as contained
MIN_WORDS = 7  # a score of fewer words is no match, unless it is the whole item: short phrases recur by chance
BLOCK_ITEMS = 20_000  # benchmark items held against the documents at once
ALIGNED_AT_ONCE = 2_000_000  # cells of an alignment batch's widest row


def seeds_of(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for the ``SEED_WORDS`` words from each position; 0 where a text ends before."""
    seeds = np.zeros(len(words), dtype=np.uint64)
    length = len(words) - SEED_WORDS + 1
    if length > 0:
        for step in range(SEED_WORDS):
            seeds[:length] = (seeds[:length] ^ words[step : step + length]) * np.uint64(0x9E3779B97F4A7C15)
    ends = np.repeat(starts[1:], np.diff(starts))
    seeds[np.arange(len(words)) + SEED_WORDS > ends] = 0
    return seeds


class SeedTable:
    """Finds which positions of a batch hold one of a sorted set of seeds."""

    def __init__(self, seeds: np.ndarray):
        self.seeds = seeds
        self.marks = np.zeros(1 << 22, dtype=bool)  # by the highest bits: passes few others on to the exact search
        self.marks[seeds >> np.uint64(42)] = True

    def find(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions that hold a known seed, and its number."""
        at = np.flatnonzero(self.marks[seeds >> np.uint64(42)] & (seeds != 0))
        number = np.searchsorted(self.seeds, seeds[at])
        same = self.seeds[np.minimum(number, len(self.seeds) - 1)] == seeds[at] if len(self.seeds) else number < 0
        return at[same], number[same]


def best_alignment(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of each row's item and text, and where in the text it ends.

    Equal words add one; a changed, added or missing word takes one off. Rows are padded
    with values that are equal to nothing on the other side.
    """
    column = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(column)), dtype=np.int32)
    best, end = np.zeros(len(items), dtype=np.int32), np.zeros(len(items), dtype=np.int64)
    for word in items.T:
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(texts == word[:, None], 1, -1))
        row = np.maximum.accumulate(new + column, axis=1) - column  # added words, a run at a time
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best, end


def _rows(words: np.ndarray, first: np.ndarray, last: np.ndarray, pad: int) -> np.ndarray:
    """The words from each ``first`` to before its ``last``, padded to rows of one width."""
    place = first[:, None] + np.arange((last - first).max())
    inside = place < last[:, None]
    return np.where(inside, words[np.where(inside, place, 0)], np.uint64(pad))


class Items:
    """A block of benchmark items and their seeds, small enough for every task."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        self.words, self.starts = hashed_words(texts)
        seeds = seeds_of(self.words, self.starts)
        self.place = np.flatnonzero(seeds)  # of each seed among the items' words
        self.place = self.place[np.argsort(seeds[self.place], kind="stable")]
        self.seeds = seeds[self.place]
        self.item = text_of_each(self.starts)[self.place]

    def keep_rare(self, documents: np.ndarray) -> None:
        """Drop each item's common seeds. ``documents`` has how many hold each seed.

        The measure is the item's own median, so at least half of its seeds stay, even if
        the item itself is in very many documents.
        """
        order = np.lexsort((documents, self.item))
        sizes = np.bincount(self.item, minlength=len(self.starts) - 1)
        middle = np.cumsum(sizes) - sizes + sizes // 2
        median = np.append(documents[order], 0)[np.where(sizes > 0, middle, 0)]
        rare = documents <= COMMON * np.maximum(median[self.item], 1)
        self.place, self.seeds, self.item = self.place[rare], self.seeds[rare], self.item[rare]

    def parts(self) -> tuple:
        return self.ids, self.words, self.starts, self.place, self.seeds, self.item

    @classmethod
    def of(cls, parts: tuple) -> Items:
        items = cls.__new__(cls)
        items.ids, items.words, items.starts, items.place, items.seeds, items.item = parts
        return items


def match_batch(batch: pa.RecordBatch, items: Items, table: SeedTable, min_score: float) -> pa.RecordBatch:
    """The items contained in a batch of documents, as ``contained_items`` returns them."""
    words, starts = hashed_words(batch.column("text"))
    at, number = table.find(seeds_of(words, starts))
    first, last = (np.searchsorted(items.seeds, table.seeds[number], side=side) for side in ("left", "right"))
    hit = np.repeat(np.arange(len(at)), last - first)  # a seed can be in several items
    seed = np.arange(len(hit)) - np.repeat(np.cumsum(last - first) - last, last - first)
    text, item = text_of_each(starts)[at[hit]], items.item[seed]
    length = np.diff(items.starts)[item]
    # Where the item would begin in the text, in steps of a quarter of its length.
    step = length // 4 + 1
    begin = (at[hit] - starts[text] - (items.place[seed] - items.starts[item])) // step
    text, item, begin = np.unique(np.stack([text, item, begin]), axis=1)
    length = np.diff(items.starts)[item]
    step = length // 4 + 1
    low = np.maximum(starts[text] + begin * step - length // 2, starts[text])
    high = np.minimum(starts[text] + (begin + 1) * step + length + length // 2, starts[text + 1])

    def align(of: np.ndarray, low: np.ndarray, high: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ends for candidates of like length at a time; ``turn`` -1 reads backwards."""
        score, end = np.zeros(len(of), dtype=np.int64), np.zeros(len(of), dtype=np.int64)
        order = np.argsort(length[of], kind="stable")
        while len(order):
            count = int(max(1, ALIGNED_AT_ONCE // (3 * length[of[order[min(len(order), 4096) - 1]]] + 4)))
            now, order = order[: min(count, 4096)], order[min(count, 4096) :]
            whole = _rows(items.words, items.starts[item[of[now]]], items.starts[item[of[now]] + 1], 1)
            score[now], end[now] = best_alignment(whole[:, ::turn], _rows(words, low[now], high[now], 2)[:, ::turn])
        return score, end

    score, end = align(np.arange(len(text)), low, high, 1)
    share = score / np.maximum(length, 1)
    good = np.flatnonzero((share >= min_score) & (score >= np.minimum(length, MIN_WORDS)))
    good = good[np.lexsort((low[good], -share[good], item[good], text[good]))]
    pair = np.stack([text[good], item[good]])
    good = good[np.append(True, (pair[:, 1:] != pair[:, :-1]).any(axis=0))[: len(good)]]  # the best of each pair
    end_word = low[good] + end[good]
    _, back = align(good, low[good], end_word, -1)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(text[good])), items.ids.take(pa.array(item[good])), pa.array(share[good]),
         pa.array(end_word - back - starts[text[good]]), pa.array(end_word - starts[text[good]])],
        ["doc_id", "item_id", "score", "first_word", "end_word"])


def contained_items(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE,
                    block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Benchmark items that documents contain, one row for each document row and item.

    Returns ``doc_id``, ``item_id``, ``score`` (1 for a whole copy, ``min_score`` at least),
    and ``first_word`` and ``end_word`` of the best match, counted in runs of letters and
    digits. Items of up to seven words must be there as a whole. Null texts, and items of fewer than three words, match nothing. Repeated
    documents and items each give their own rows; empty tables give an empty result.
    """
    items = benchmark.select("item_id", "text")
    blocks = max(1, -(-items.count() // block_items))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_matches(documents.select("doc_id", "text"), items.where(block == number), min_score)
             for number in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _matches(documents: DataFrame, block: DataFrame, min_score: float) -> DataFrame:
    """``contained_items`` for a block of the benchmark."""
    context = documents.sparkSession.sparkContext
    rows = block.orderBy("item_id", "text").toArrow().combine_chunks()
    columns = [rows.column(name).combine_chunks() for name in ("item_id", "text")]
    items = Items(*(c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns))
    known = np.unique(items.seeds)
    seeds = context.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = SeedTable(seeds.value), np.zeros(len(seeds.value), dtype=np.int64)
        for batch in batches:
            words, starts = hashed_words(batch.column("text"))
            at, number = table.find(seeds_of(words, starts))
            _, first = np.unique(np.stack([text_of_each(starts)[at], number]), axis=1, return_index=True)
            total += np.bincount(number[first], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["seed", "documents"])

    counted = (documents.select("text").mapInArrow(count, "seed long, documents long")
               .groupBy("seed").agg(F.sum("documents").alias("documents")).toArrow())
    frequency = np.zeros(len(known), dtype=np.int64)
    frequency[np.asarray(counted.column("seed"))] = np.asarray(counted.column("documents"))
    items.keep_rare(frequency[np.searchsorted(known, items.seeds)])
    shared = context.broadcast(items.parts())

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Items.of(shared.value)
        table = SeedTable(np.unique(own.seeds))
        for batch in batches:
            yield match_batch(batch, own, table, min_score)

    kinds = {"doc_id": documents.schema["doc_id"], "item_id": block.schema["item_id"]}
    named = ", ".join(f"{name} {field.dataType.simpleString()}" for name, field in kinds.items())
    return documents.mapInArrow(match, f"{named}, score double, first_word long, end_word long")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item."""
    other = free_name(documents, "tainted")
    tainted = contained_items(documents, benchmark).select(F.col("doc_id").alias(other))
    return documents.join(tainted, F.col("doc_id").eqNullSafe(F.col(other)), "left_anti")


def contained_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of the ``benchmark`` table, with the item and score."""
    return contained_items(read_texts(spark, tables_dir), read_texts(spark, tables_dir, "benchmark"))
