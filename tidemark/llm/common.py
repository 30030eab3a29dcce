"""Helpers shared by the text operators: reading tables, folds, bounded training
samples and Arrow batches of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import scratch_dir

# A batch sent to a Python worker holds at most this many rows and bytes, so that
# long texts do not add up in its memory.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One table of ``tables_dir``, with bounded batches set for its Python steps."""
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    path = scratch_dir(df.sparkSession, label) + "/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: str, folds: int) -> Column:
    """Stable fold number of a row: crc32 of its key's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def training_sample(labelled: DataFrame, label: str, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each label value, or all rows of rarer values, with a ``weight``.

    Weights restore the label values' true shares and are 1 on average, so a model learns the
    same balance from a small table, taken whole, as from a large one. Rows are chosen by a
    hash of their key, so a rerun takes the same ones. The number of label values must be
    small. Rows without a label are left out.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    kept = sum(min(bound, size) for size in sizes.values()) / max(sum(sizes.values()), 1)
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, bound / size)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key).cast("string")), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(draw < share).withColumn("weight", kept / share)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str | StructType) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield work(batch)

    return df.mapInArrow(run, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch of texts in order, and where each text's words begin.

    Words are parted by ASCII white space; null texts have none. The second result
    has one more entry than there are texts.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, starts = lists.flatten(), np.asarray(lists.offsets)
    full = np.asarray(pc.greater(pc.binary_length(flat), 0))
    before = np.concatenate(([0], np.cumsum(full)))
    return flat.filter(pa.array(full)), before[starts - starts[0]]


def hashed_words(texts: pa.Array, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of a batch's words, and where each text's words begin.

    Words are runs of letters and digits in lower case, so punctuation, line breaks and
    capitals make no difference. With ``stem``, a second column has the hashes of each word's
    first ``stem`` characters.
    """
    plain = pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\p{L}\p{N}]+", " "))
    words, starts = split_words(plain)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    forms = [distinct] if stem is None else [distinct, [word[:stem] + "*" for word in distinct]]
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, form), np.uint64, len(form)) for form in forms]
    order = np.asarray(coded.indices)
    return (hashes[0][order] if stem is None else np.stack(hashes, axis=1)[order]), starts


def text_of_each(starts: np.ndarray) -> np.ndarray:
    """For every word of a batch, the number of its text."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
