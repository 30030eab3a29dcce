"""Common lines against a plain count, also after documents were removed.

All texts are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import line_index
from tidemark.llm.line_index import LineIndex

ODD = [None, "", "\n", " \n\t\n", "Same line\nother", "  sAME LINE \r\nx", "É same", "é same", "x" * 100_000, "Same line\nother"]


def plain(texts, counted, limit):
    """Texts without the lines that ``limit`` of the ``counted`` texts have."""
    def keys(text):
        lines = (text or "").split("\n")
        return [(line, "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))) for line in lines]

    holders = Counter(key for text in counted for key in {key for _, key in keys(text)})
    kept = [[line for line, key in keys(text) if not key or holders[key] < limit] for text in texts]
    return [("\n".join(lines), len(keys(text)), len(keys(text)) - len(lines)) for text, lines in zip(texts, kept)]


def frame(spark, texts):
    """Rows with extra columns whose names the operator uses itself."""
    schema = "doc_id long, text string, lines string, row int, high long, hash long, n_lines string"
    return spark.createDataFrame([(i, t, "l", 1, 2, 3, "n") for i, t in enumerate(texts)], schema)


def cleaned(index, documents):
    result = index.clean(documents)
    assert result.columns == ["doc_id", "text", "lines", "row", "high", "hash", "n_lines", "n_dropped"]
    rows = sorted(result.collect())
    assert all((row["lines"], row["row"], row["high"], row["hash"]) == ("l", 1, 2, 3) for row in rows)
    return [(row.text, row.n_lines, row.n_dropped) for row in rows]


def test_lines_follow_the_counts_as_documents_come_and_go(spark, tmp_path):
    rng = random.Random(3)
    texts = ODD + ["\n".join(f"{' ' * rng.randrange(2)}Line {min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(12)))
                   for _ in range(150)]
    index = LineIndex(spark, str(tmp_path), min_documents=5)
    documents = frame(spark, texts)
    assert cleaned(index, documents) == plain(texts, [], 5)
    index.add(documents.where("doc_id < 100"))
    assert cleaned(index, documents) == plain(texts, texts[:100], 5)
    index.add(documents.where("doc_id >= 100"))
    assert cleaned(index, documents) == plain(texts, texts, 5)
    index.remove(documents.where("doc_id % 3 > 0"))
    assert cleaned(index, documents) == plain(texts, texts[::3], 5)
    index.remove(documents.where("doc_id % 3 = 0"))
    assert cleaned(index, documents) == plain(texts, [], 5)
    index.add(documents.limit(0))
    assert index.clean(documents.limit(0)).count() == 0


def test_more_filter_shards_change_nothing(spark, tmp_path, monkeypatch):
    texts = [f"a{i % 40}\nb{i % 90}\nc{i}" for i in range(400)]
    for name, value in (("SHARD_LINES", 5), ("PROBED_SHARDS", 3)):
        monkeypatch.setattr(line_index, name, value)
    index = LineIndex(spark, str(tmp_path), min_documents=5)
    index.add(frame(spark, texts[:150]))
    index.add(frame(spark, texts[150:]))
    assert index._state()[2] == 16  # some are never probed
    assert cleaned(index, frame(spark, texts)) == plain(texts, texts, 5)


def test_filters_hold_exactly_what_was_added_and_not_removed():
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63 - 1, line_index.SHARD_LINES)
    table = np.zeros((line_index.BUCKETS, line_index.SLOTS), dtype=np.uint16)

    def held(some):
        marks, first, second = line_index._places(some)
        return ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(axis=1)

    line_index.update_filter(table, keys, np.ones(len(keys), bool))
    assert held(keys).all()
    assert held(rng.integers(-(2**63), 2**63 - 1, 100_000)).mean() < 0.001
    gone, left = keys[: len(keys) // 2], keys[len(keys) // 2 :]
    line_index.update_filter(table, gone, np.zeros(len(gone), bool))
    assert held(left).all() and held(gone).mean() < 0.001


@pytest.mark.parametrize("text,keys", [(None, 1), (b"", 1), (b"a\n", 2)])
def test_a_text_has_a_key_for_every_line(text, keys):
    assert len(line_index.line_keys(text)) == keys
