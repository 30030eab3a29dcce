"""Document quality: fixed limits, then boosted trees over document statistics.

Two limits reject a document outright: fewer than 50 words, or more than half of
its words inside repeated three-word windows. The rest is judged by trees fitted on
labelled documents. Repetition, symbols and capitals can only lower the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import boosting
from tidemark.llm.common import map_batches, read_texts, training_sample

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LABELLED_ROWS = 10_000  # labelled documents of each class used for fitting
BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"!?.,;:"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# How the score may move as each feature grows: words, characters a word, then the shares
# of symbols, repeated lines, repeated words, capitals, marks and distinct words.
MONOTONE = np.array([0, 0, -1, -1, -1, -1, 0, 0])


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    again = np.zeros(len(words), dtype=bool)
    for at, window in enumerate(windows):
        first = seen.setdefault(window, at)
        if first != at:
            again[at : at + 3] = again[first : first + 3] = True
    return int(again.sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the features of one text; a null text is empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    chars = len(text) - (len(raw) - len(raw.translate(None, BLANKS)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    doubled = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    n, size = max(len(words), 1), max(chars, 1)
    features = [np.log1p(len(words)), chars / n, symbols / size, doubled / max(len(lines), 1), repeated / n,
                (len(raw) - len(raw.translate(None, CAPITALS))) / size,
                (len(raw) - len(raw.translate(None, MARKS))) / size, len(set(words)) / n]
    return [len(words), chars, symbols, doubled, repeated], features


def fit_quality(documents: DataFrame, labels: DataFrame, bound: int = LABELLED_ROWS) -> boosting.Trees:
    """Fit the trees on at most about ``bound`` labelled documents of each class."""
    chosen = training_sample(labels.select("doc_id", F.col("quality").cast("int")), "quality", "doc_id", bound)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most the bound in size

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [statistics(text)[1] for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("quality"), batch.column("weight"), pa.array(rows, pa.list_(pa.float64()))],
            ["quality", "weight", "features"])

    rows = map_batches(sample.select("quality", "weight", "text"), features,
                       "quality int, weight double, features array<double>").collect()
    table = np.array([r.features for r in rows]).reshape(len(rows), len(MONOTONE))
    labels, weights = np.array([(r.quality, r.weight) for r in rows], dtype=float).reshape(len(rows), 2).T
    order = np.lexsort((labels, *table.T))  # the same trees whatever order the tasks end in
    return boosting.fit(table[order], labels[order], MONOTONE, weights[order])


def _verdicts(texts: pa.Array, trees: boosting.Trees) -> list[np.ndarray]:
    """The columns that ``judge_quality`` adds, for a batch of texts."""
    found = [statistics(text) for text in texts.to_pylist()]
    counts = np.array([c for c, _ in found], dtype=np.int64).reshape(len(found), len(COUNTS))
    score = boosting.score(trees, np.array([f for _, f in found]).reshape(len(found), len(MONOTONE)))
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
    return [*counts.T, failed, score, ~failed & (score >= 0.5)]


def judge_quality(documents: DataFrame, trees: boosting.Trees) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS``, ``base_failed``, ``score`` and ``kept`` of every row.

    Null and empty texts have no words and fail the word limit. Repeated rows are judged
    alike, and an empty table gives an empty result. Other columns are not read.
    """
    model = documents.sparkSession.sparkContext.broadcast(tuple(trees))
    names = ["doc_id", *COUNTS, "base_failed", "score", "kept"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _verdicts(batch.column("text"), boosting.Trees(*model.value))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)], names)

    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), work,
                       f"doc_id {kind}, {counts}, base_failed boolean, score double, kept boolean")


def good_documents(documents: DataFrame, trees: boosting.Trees) -> DataFrame:
    """The rows of ``documents``, with all their columns, that ``judge_quality`` keeps."""
    model = documents.sparkSession.sparkContext.broadcast(tuple(trees))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(_verdicts(batch.column("text"), boosting.Trees(*model.value))[-1]))

    return map_batches(documents, work, documents.schema)


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, with trees fitted on the ``labels`` table."""
    documents = read_texts(spark, tables_dir)
    trees = fit_quality(documents, read_texts(spark, tables_dir, "labels"))
    return judge_quality(documents, trees)
