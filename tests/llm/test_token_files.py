"""Token files against the tokenizer's own ids; all texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import packing, token_files
from touchline.session import run_folder

TEXTS = [None, "", "one", " \n", "é𝄞 ñ <|endoftext|> it's 2024", "word " * 3000, "one"]


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 1000, 5000])
@pytest.mark.parametrize("most", [0, 1, 700, 1_000_000])
def test_any_run_of_numbers_is_found_again(count, most):
    numbers = np.cumsum(np.random.default_rng(count).integers(0, most + 1, count))
    held = token_files.Boundaries.of(numbers)
    for first, last in [(0, count), (0, 1), (count - 1, count), (count // 3, count // 2 + 1)]:
        assert held[first:last].tolist() == numbers[first:last].tolist()
    assert len(held.low + held.high + held.samples) <= count * (np.log2(most + 2) + 3) / 8 + 8


def test_documents_come_back_in_order_with_their_ids(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 50)
    rows = [(i * 7 % 101, TEXTS[i % len(TEXTS)]) for i in range(101)] + [(None, "none"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = run_folder(spark, "test")
    token_files.write(docs, packing.read_tokenizer(), folder)
    got = sorted(token_files.read(spark, folder).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True

    def ids(text):
        return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]

    assert [r["key"] for r in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    start, expected = 0, sorted((str(k), ids(text)) for k, text in rows)
    for row in got:
        assert row["start"] == start and row["length"] == len(row["ids"]) // 4
        start += row["length"]
    assert sorted((str(r["key"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == expected


def test_no_documents_give_empty_files(spark):
    folder = run_folder(spark, "test")
    token_files.write(spark.createDataFrame([], "doc_id string, text string"), packing.read_tokenizer(), folder)
    assert token_files.read(spark, folder).count() == 0
