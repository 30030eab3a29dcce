"""Language identification by naive Bayes over hashed character n-grams.

Counts of one to four letters in a row are gathered in Spark for each language. Their log
probabilities form one matrix, which every task holds and adds up over a text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fold, map_batches, read_texts, training_sample

LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 15  # hashed n-grams that are told apart
LEARNED_TEXTS = 5_000  # documents of each language that are learned from
SMOOTHING = 0.5
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
LETTERS_AT_ONCE = 1 << 20


def letter_parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed n-grams of a batch: (first text, buckets, where each text's begin), in parts.

    Letters are lowered, and everything between them counts as one blank. A part holds
    whole texts, about ``LETTERS_AT_ONCE`` characters or one text of more.
    """
    plain = pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\p{L}]+", " "))
    plain = pc.utf8_trim(plain, " ")
    sizes = np.asarray(pc.utf8_length(plain)).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // LETTERS_AT_ONCE
    for first, end in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))(
            np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(sizes)])))):
        if end == first:
            continue
        # A blank on either side of each text marks where its words begin and end.
        joined = "".join(f" {text} " for text in plain[first:end].to_pylist())
        letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        ends = np.cumsum(sizes[first:end] + 2)
        left = np.repeat(ends, sizes[first:end] + 2) - np.arange(len(letters))
        buckets = np.zeros((len(letters), len(LENGTHS)), dtype=np.int32)  # bucket 0 counts for nothing
        code = np.zeros(len(letters), dtype=np.uint32)
        for step, length in enumerate(LENGTHS):
            ahead = letters[length - 1 :]
            code[: len(ahead)] = (code[: len(ahead)] + ahead + np.uint32(1)) * np.uint32(0x9E3779B1)
            buckets[:, step] = np.where(left >= length, 1 + (code >> np.uint32(8)) % np.uint32(BUCKETS - 1), 0)
        yield int(first), buckets.ravel(), (ends - sizes[first:end] - 2) * len(LENGTHS)


def learn_languages(documents: DataFrame, bound: int = LEARNED_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each bucket in each of them.

    Learns from ``text`` and non-null ``lang`` of about ``bound`` documents of each
    language, or all of rarer ones.
    """
    sample = training_sample(documents.select("doc_id", "text", "lang"), "lang", "doc_id", bound)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for _, buckets, _ in letter_parts(batch.column("text").filter(pa.array(langs == lang))):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "bucket", "n"])

    # At most BUCKETS rows for each language.
    counts = (sample.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.zeros((len(langs), BUCKETS))
    table[np.searchsorted(langs, counts["lang"]), counts["bucket"]] = counts["n"]
    table[:, 0] = 0
    chances = np.log(table + SMOOTHING) - np.log((table + SMOOTHING).sum(axis=1, keepdims=True))
    chances[:, 0] = 0
    return langs, chances.astype(np.float32)


def predict_languages(documents: DataFrame, langs: list[str], chances: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its text alone.

    The score is the probability of the language by the mean over n-grams, so it does not
    rise to one merely because a text is long. Texts without letters, null and empty ones
    included, are ``und`` with score 0, and so is all if nothing was learned. Repeated rows
    get the same answer.
    """
    shared = documents.sparkSession.sparkContext.broadcast((langs, chances))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, chances = shared.value
        names, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
        for first, buckets, starts in letter_parts(batch.column("text")) if langs else ():
            sums = np.stack([np.add.reduceat(row[buckets], starts, dtype=np.float64) for row in chances])
            sizes = np.diff(np.append(starts, len(buckets))) // len(LENGTHS)
            best = sums.argmax(axis=0)
            odds = np.exp((sums - sums.max(axis=0)) / np.sqrt(sizes))
            at = first + np.flatnonzero(sizes > 2)  # the two blanks alone are no text
            names[at] = np.array(langs, dtype=object)[best[at - first]]
            scores[at] = (1 / odds.sum(axis=0))[at - first]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), work, f"doc_id {kind}, lang_pred string, score double")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    documents = read_texts(spark, tables_dir)
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    model = learn_languages(documents.where(~held_out))
    return predict_languages(documents, *model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
