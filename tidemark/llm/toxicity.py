"""Toxicity by logistic regression over hashed words, word pairs and skip-grams.

The weights are learned with FTRL-proximal: every weight has its own learning rate, and an
L1 penalty keeps those of unhelpful words at zero. What remains is small enough to send to
every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fold, hashed_words, map_batches, read_texts, text_of_each, training_sample

BUCKETS = 1 << 20
LEARNED_TEXTS = 4_000  # labelled documents of each class that are learned from
STEM = 4  # first characters of a word that stand for all its inflected forms
PASSES = 8
RATE, SMOOTH, L1, L2 = 1.0, 1.0, 4.0, 0.1
FOLDS, HELD_OUT = 5, 0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a batch's features, in order of texts, and each one's text.

    Every position gives its word, the word's stem, the pair with the next word, and the
    pair that skips one.
    """
    words, starts = hashed_words(texts, STEM)
    text = text_of_each(starts)
    found = np.full((len(words), 4), -1, dtype=np.int64)
    found[:, :2] = words >> np.uint64(44)
    for gap in (1, 2):
        pair = (words[:-gap, 0] * np.uint64(0x9E3779B97F4A7C15) ^ words[gap:, 0]) * np.uint64(2 * gap + 0xC2B2AE3D27D4EB4F)
        found[:-gap, 1 + gap] = np.where(text[:-gap] == text[gap:], (pair >> np.uint64(44)).astype(np.int64), -1)
    flat = found.ravel()
    return flat[flat >= 0], np.repeat(text, 4)[flat >= 0]


def learn_weights(examples: list[tuple[np.ndarray, int, float]], passes: int = PASSES) -> np.ndarray:
    """FTRL-proximal over examples of (distinct buckets, label, how much it counts); the last weight is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        drawn = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -drawn / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for number in order.permutation(len(examples)):
            buckets, label, counts = examples[number]
            at = np.append(buckets, BUCKETS)
            now = weights(at)
            slope = counts * (1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label)
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / RATE * now
            n[at] += slope**2
    return weights(slice(None))


def learn_toxicity(documents: DataFrame, labels: DataFrame, bound: int = LEARNED_TEXTS) -> np.ndarray:
    """Weights learned from about ``bound`` labelled documents of each class.

    The algorithm sees one document after another, so one task learns from the sample.
    """
    chosen = training_sample(labels.select("doc_id", F.col("toxic").cast("int")), "toxic", "doc_id", bound)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most the bound in size

    def prepare(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, text = features(batch.column("text"))
        cuts = np.searchsorted(text, np.arange(1, len(batch)))
        rows = [np.unique(part) for part in np.split(buckets, cuts)][: len(batch)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), batch.column("weight"), pa.array(rows, pa.list_(pa.int64()))],
            ["doc_id", "toxic", "weight", "buckets"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "toxic", "weight")),
                                                        batch.column("buckets").to_numpy(zero_copy_only=False))]
        rows.sort(key=lambda row: row[0])  # the same order on every run
        found = learn_weights([(buckets, toxic, weight) for _, toxic, weight, buckets in rows])
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "weight"])

    found = (map_batches(sample, prepare, "doc_id long, toxic int, weight double, buckets array<long>").repartition(1)
             .mapInArrow(learn, "bucket long, weight double").toPandas())
    weights = np.zeros(BUCKETS + 1, dtype=np.float32)
    weights[found["bucket"]] = found["weight"]
    return weights


def score_toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row, from its text alone.

    A feature counts once however often a text repeats it. Null, empty and wordless texts
    get the score of the bias alone. Repeated rows get the same score.
    """
    used = np.flatnonzero(weights)
    shared = documents.sparkSession.sparkContext.broadcast((used, weights[used]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(BUCKETS + 1, dtype=np.float32)
        own[shared.value[0]] = shared.value[1]
        for batch in batches:
            buckets, text = features(batch.column("text"))
            helpful = np.flatnonzero(own[buckets])
            once = np.unique(text[helpful] * (BUCKETS + 1) + buckets[helpful])
            total = np.bincount(once // (BUCKETS + 1), own[once % (BUCKETS + 1)], minlength=len(batch)) + own[BUCKETS]
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the ``labels`` table."""
    documents, labels = read_texts(spark, tables_dir), read_texts(spark, tables_dir, "labels")
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    weights = learn_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")
