"""Token records against the tokenizer's own result, and an exact round trip through the files."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitchside.llm import token_records
from pitchside.llm.token_records import Encoder, framed, read_in_order, read_record, read_shuffled, read_tokenizer, write_token_records

RNG = random.Random(8)
# Made up for these tests: pieces whose tokens depend on what stands beside them.
PIECES = ["the", "Word", "don't", "'Some", "!'s", " ", "\n", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "endoftext|>", "é,", "H̱", "İ", "İ",
          "...", "$$$", "12", "3.4", "漢字", "ß", "́", "\x00", "ΑΣ", "😀", "'", "ll"]


def mixed_text() -> str:
    return "".join(RNG.choices(PIECES, k=RNG.randint(0, 30)))


def own_ids(texts: list[str | None]) -> list[list[int]]:
    return [x.ids for x in Tokenizer.from_str(read_tokenizer()).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_those_of_whole_texts(monkeypatch, vocabulary):
    monkeypatch.setattr(token_records, "SLICE_BYTES", 300)  # so that some texts are worked on in pieces
    with open(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        tokenizer = file.read()
    encode, whole = Encoder(tokenizer), Tokenizer.from_str(tokenizer)
    for _ in range(300):
        texts = [None, *(mixed_text() for _ in range(6)), mixed_text() * 9]
        wanted = [x.ids for x in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [x.tolist() for x in encode(pa.array(texts))] == wanted


def test_records_come_back_in_order_and_shuffled(spark, tmp_path, monkeypatch):
    texts = [mixed_text() for _ in range(200)] + [None, "", "long text " * 200_000]
    rows = [(RNG.choice([k, k, None]) if k % 9 == 0 else k, t, "x", 1) for k, t in enumerate(texts)]
    rows += rows[:5]  # whole rows that stand twice
    RNG.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, start int")
    index = write_token_records(docs, read_tokenizer(), 1, f"file://{tmp_path}/records")
    read = sorted(read_in_order(index).collect(), key=lambda r: r["start"])
    wanted = sorted(((k, [*ids, 1]) for (k, *_), ids in zip(rows, own_ids([r[1] for r in rows]), strict=True)),
                    key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    found = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read]
    assert sorted(found, key=lambda x: (x[0] is not None, x[0] or 0, x[1])) == wanted
    assert [k for k, _ in found] == [k for k, _ in wanted]
    assert [r["start"] for r in read] == np.append(0, np.cumsum([r["n_tokens"] for r in read]))[:-1].tolist()
    first, again, other = (read_shuffled(index, seed).collect() for seed in (1, 1, 2))
    assert first == again != other and set(first) == set(other) == set(map(tuple, read))
    assert len(read_shuffled(index.where("doc_id = 7"), 1).collect()) == 1


def test_no_documents_give_no_records(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    index = write_token_records(empty, read_tokenizer(), 1, f"file://{tmp_path}/records")
    assert index.count() == read_in_order(index).count() == 0


def test_damaged_records_are_errors():
    record = framed(b"some bytes")
    assert read_record(pa.BufferReader(record)) == b"some bytes" and read_record(pa.BufferReader(b"")) is None
    for damaged in (record[:-1], record[:5], b"x" + record[1:], record[:14] + b"x" + record[15:]):
        with pytest.raises(ValueError):
            read_record(pa.BufferReader(damaged))
