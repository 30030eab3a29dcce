"""Broken markup, wrappers around whole pages, short items, odd letters and clashing columns.

All texts and pages are made up for the tests, broken ones on purpose.
"""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import decontaminate, mixing, simhash, token_files
from tidemark.llm.web_pages import parse_page


@pytest.mark.parametrize("part", ["<a ", "<p '", "<!", "<div>", "<form>", "<div></p>", '<a title="', "</div ", "&amp", "<b x=", "<script ", "</script  "])
def test_broken_markup_is_read_in_one_go(part):
    start = time.perf_counter()
    parse_page(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("before,after", [
    ('<div class="page-with-sidebar">', "</div>"), ('<div class="post comments-open">', "</div>"),
    ('<form id="aspnetForm" action="x">', "</form>"), ("<form>", ""), ('<body class="menu-open no-footer">', "</body>"),
    ("<p title=don't>", "</p>")])
def test_wrappers_of_a_whole_page_keep_its_text(before, after):
    page = f'<html>{before}<nav>menu</nav><p>The first part.</p><p>The second, longer part.</p><div class="sidebar">more</div>{after}</html>'
    assert parse_page(page)[0] == ["The first part.", "The second, longer part."]


def test_small_forms_and_marked_elements_go():
    page = "<p>" + "text " * 50 + "</p><form><p>Search</p></form><div class='comments'>Nice!</div><div class='menu menu-open'>m</div>"
    assert parse_page(page)[0] == [("text " * 50).strip()]


def found(spark, texts, items):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontaminate.contained_items(documents, benchmark).collect()}


def test_short_items_need_all_their_words(spark):
    texts = ["We visited the capital city of France in spring.", "Question: name the capital city of Peru! Answer: Lima."]
    assert found(spark, texts, ["Name the capital city of Peru"]) == {(1, 0)}


def test_edited_items_are_found(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    items = [[rng.choice(words) for _ in range(rng.randrange(15, 60))] for _ in range(100)]
    texts = []
    for item in items:
        edited = list(item)
        for at in rng.sample(range(len(item)), len(item) // 5):
            edited[at] = rng.choice(words)
        texts.append(" ".join(rng.choices(words, k=100) + edited + rng.choices(words, k=100)))
    texts += [" ".join(rng.choices(words, k=300)) for _ in range(100)]
    pairs = found(spark, texts, [" ".join(item) for item in items])
    assert len({(i, i) for i in range(100)} & pairs) >= 90 and all(a == b for a, b in pairs)


def test_a_capital_i_with_a_dot_gets_the_librarys_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as handle:
        vocabulary = handle.read()
    texts = ["T.C.İ.", "İ, İ! aİ.b", "É. é, ß: ǅ; A.B.C", "İstanbul."]
    encoded = token_files.Encoder(vocabulary).encode(pa.array(texts))
    expected = [Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoded] == expected


def test_stages_keep_columns_of_any_name(spark):
    names = ["text_hash", "chosen", "Chosen_Hash", "tainted", "mixed", "copies", "f", "root"]
    rows = [(i, f"one two three four {i} " * 20, "s", *range(8)) for i in range(12)]
    documents = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'{name} long' for name in names)}")
    benchmark = spark.createDataFrame([(1, "nothing of this is in any of the texts here")], "item_id long, text string")
    for kept in (simhash.one_of_each_group(documents), decontaminate.without_benchmark(documents, benchmark), mixing.repeated_by_mix(documents)):
        assert kept.columns == documents.columns
        assert kept.count() > 0 and all(tuple(row)[3:] == tuple(range(8)) for row in kept.collect())
