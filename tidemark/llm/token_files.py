"""Token ids of documents in compressed files that can be read one document at a time.

A file holds one independent zstandard frame for each document, whose content is its ids
as little-endian unsigned 32-bit integers. A skippable frame with the documents' keys
(64-bit integers) follows, and the seek table in the public "zstd seekable" layout, which
gives every frame's sizes and checksum. Any zstandard tool can unpack a file whole.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import read_texts, split_words, written
from tidemark.session import scratch_dir

END_ID = 1
NO_KEY = -(2**63)  # stands for a null document key
# Marks of the seekable layout: skippable frames, the seek table's last bytes, and the flag for checksums.
KEYS_MARK, TABLE_MARK, LAST_MARK, HAS_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
REMEMBERED = 600_000  # pieces whose ids a Python worker keeps at hand


class Frames(NamedTuple):
    """Where each document of a file lies."""

    keys: np.ndarray
    offsets: np.ndarray
    table: np.ndarray


def write_frames(out: BinaryIO, documents: Iterable[tuple[int, bytes]]) -> None:
    """Write (key, content) pairs as frames, then the keys and the seek table."""
    packer, keys, table = zstandard.ZstdCompressor(level=1), [], []
    for key, content in documents:
        frame = packer.compress(content)
        out.write(frame)
        keys.append(key)
        table.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
    named = np.array(keys, dtype="<i8").tobytes()
    out.write(struct.pack("<II", KEYS_MARK, len(named)) + named)
    entries = np.array(table, dtype=ENTRY).tobytes()
    out.write(struct.pack("<II", TABLE_MARK, len(entries) + 9) + entries)
    out.write(struct.pack("<IBI", len(table), HAS_CHECKSUMS, LAST_MARK))


def read_index(file: pa.NativeFile) -> Frames:
    """Read a file's keys and seek table from its end."""
    end = file.size()
    count, flags, mark = struct.unpack("<IBI", file.read_at(9, end - 9))
    if mark != LAST_MARK or flags != HAS_CHECKSUMS:
        raise ValueError("not a token file: its seek table is missing")
    table = np.frombuffer(file.read_at(count * ENTRY.itemsize, end - 9 - count * ENTRY.itemsize), dtype=ENTRY)
    offsets = np.concatenate(([0], np.cumsum(table["packed"], dtype=np.int64)))
    keys = np.frombuffer(file.read_at(8 * count, int(offsets[-1]) + 8), dtype="<i8")
    return Frames(keys, offsets, table)


def read_document(file: pa.NativeFile, frames: Frames, number: int) -> bytes:
    """Unpack one document's ids; fails if they do not match their checksum."""
    entry = frames.table[number]
    frame = file.read_at(int(entry["packed"]), int(frames.offsets[number]))
    content = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(entry["size"]))
    if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entry["checksum"]:
        raise ValueError(f"document {number} is damaged: its checksum differs")
    return content


class Encoder:
    """Encodes texts piece by piece, so that a piece met before costs a lookup.

    White space never joins a token of these vocabularies, and a mark after a letter
    begins a new one. Cutting there leaves the ids as those of the whole text. The capital I
    with a dot (U+0130) is the exception: in lower case it ends in a mark of its own.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        # The vocabulary ignores case, but not in names of special tokens such as <|endoftext|>.
        plain = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        pieces, starts = split_words(pc.replace_substring_regex(plain, r"([^\P{L}\x{130}])([.,;:!?])", r"\1 \2"))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = [piece for piece in distinct if piece not in self.known]
        for piece, found in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, dtype="<u4").tobytes()
        parts = [self.known[piece] for piece in distinct]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        every, begins = np.frombuffer(b"".join(parts), dtype="<u4"), np.cumsum(sizes) - sizes
        order = np.asarray(coded.indices)
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        ids = every[np.arange(lengths.sum()) + np.repeat(begins[order] - (ends - lengths), lengths)].tobytes()
        cuts = 4 * np.concatenate(([0], ends))[starts]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def write_tokens(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of every document to files in ``folder``, in ascending ``doc_id`` order.

    ``vocabulary`` is the JSON text of a tokenizer that ignores case. Each document ends with ``end_id``; a
    null or empty text has only that. Repeated rows are written as often as they occur,
    and null ids come first. Returns one row a file: ``number``, ``path``, ``documents``
    and ``tokens``. A file appears under its name when complete, so a task that is run
    again replaces it with the same content.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast({"vocabulary": vocabulary})
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = shared.value, [0, 0]
        if "encoder" not in held:  # a worker process keeps this object for all its tasks
            held["encoder"] = Encoder(held["vocabulary"])
        encoder = held["encoder"]

        def contents() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for key, ids in zip(batch.column("doc_id").to_pylist(),
                                    encoder.encode(pc.fill_null(batch.column("text"), ""))):
                    totals[0] += 1
                    totals[1] += len(ids) // 4 + 1
                    yield NO_KEY if key is None else key, ids + end

        task = TaskContext.get()
        path = f"{folder}/tokens-{task.partitionId():06d}.zst"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(name))
        attempt = f"{name}.{task.taskAttemptId()}"
        with store.open_output_stream(attempt) as out:
            write_frames(out, contents())
        store.move(attempt, name)
        yield pa.RecordBatch.from_pydict({"number": [task.partitionId()], "path": [path],
                                          "documents": [totals[0]], "tokens": [totals[1]]})

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return written(ordered.mapInArrow(write, "number long, path string, documents long, tokens long"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read back every document of files that ``write_tokens`` listed.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of its ids. A task reads one file, a document at a time.
    """
    before = F.sum("tokens").over(Window.orderBy("number")) - F.col("tokens")  # a row for each file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    frames = read_index(file)
                    sums = [zlib.crc32(read_document(file, frames, i)) for i in range(len(frames.keys))]
                sizes = frames.table["size"].astype(np.int64) // 4
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(frames.keys, mask=frames.keys == NO_KEY),
                    "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                    "ids_crc32": np.array(sums, dtype=np.int64)})

    spread = files.withColumn("before", before).select("path", "before").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` to token files in the shared folder and read them back.

    ``tokenizer`` names a tokenizer's JSON file; by default the word vocabulary in the
    folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    return read_tokens(write_tokens(documents, scratch_dir(documents.sparkSession, "tokens"), vocabulary))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, as read from the files."""
    return token_files(read_texts(spark, tables_dir))
