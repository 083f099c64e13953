"""Token ids of texts in files of length-delimited records, with an index of offsets.

A file is a row of records and nothing else. All numbers are little-endian::

    uint64  length of the body
    uint32  masked checksum of these eight bytes
    body    uint8 1 if the document has an id, uint8 bytes per token, int64 id, tokens
    uint32  masked checksum of the body

A checksum is the CRC-32, turned right by 15 bits plus 0xA282EAD8, so that
checksums of data that holds checksums stay useful. Tokens take two bytes each
where the vocabulary allows it, else four.

The index is a Parquet table beside the files, with a row for each record. It
names only files of tasks that ended well: what a lost task leaves behind is
never read. Records can be read in order, file by file, or at their offsets in
any order, such as a new one for each pass of a training run.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.text import SLICE_BYTES, flat_bytes, pieces, text_slices, word_spans
from pitchside.llm.workers import prepare_workers
from pitchside.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
#: A file is closed after the record with which it reaches this size.
FILE_BYTES = 64 << 20
#: Bytes of records that a task reads, about, and the most tasks that read.
TASK_BYTES, TASKS = 16 << 20, 100_000
#: Words whose tokens a task remembers.
KNOWN_WORDS = 1_000_000
#: Words that are encoded in one call.
WORDS_A_LINE = 64

_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<BBq")
_INDEX = "doc_id long, file string, offset long, length long, n_tokens long, part int, before long"
_RECORD = "doc_id long, start long, n_tokens long, ids binary"


def masked_checksum(data: bytes) -> int:
    """CRC-32 turned right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(body: bytes) -> bytes:
    """The record of ``body``: its length and the body, each with its checksum."""
    length = _LENGTH.pack(len(body))
    return b"".join((length, _CHECK.pack(masked_checksum(length)), body, _CHECK.pack(masked_checksum(body))))


def read_record(source: pa.NativeFile) -> bytes | None:
    """The body of the record at the file's position; None at its end. Damage is an error."""
    head = source.read(_LENGTH.size + _CHECK.size)
    if not head:
        return None
    if len(head) < _LENGTH.size + _CHECK.size or _CHECK.unpack(head[_LENGTH.size:])[0] != masked_checksum(head[:_LENGTH.size]):
        raise ValueError("a record's length is damaged")
    size = _LENGTH.unpack(head[:_LENGTH.size])[0]
    rest = source.read(size + _CHECK.size)
    if len(rest) < size + _CHECK.size or _CHECK.unpack(rest[size:])[0] != masked_checksum(rest[:size]):
        raise ValueError("a record's body is damaged")
    return rest[:size]


def _packed(doc_id: int | None, ids: np.ndarray) -> bytes:
    return _HEAD.pack(doc_id is not None, ids.itemsize, doc_id or 0) + ids.tobytes()


def _unpacked(body: bytes) -> tuple[int | None, np.ndarray]:
    has_id, width, doc_id = _HEAD.unpack_from(body)
    ids = np.frombuffer(body, "<u2" if width == 2 else "<u4", offset=_HEAD.size)
    return doc_id if has_id else None, ids.astype("<u4")


class Encoder:
    """Token ids of texts.

    Where the tokenizer treats words apart from each other and drops white
    space, each distinct word is encoded once and its tokens are remembered.
    Letters are made lower case first if it does so, and marks that close a
    word are words of their own if it cuts there.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_word = self._alike("two\n words", "two", "words")
        self.fold = self._alike("Two", "two")
        self.special = [x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut = np.zeros(256, bool)  # marks that never share a token with a letter before them
        for mark in string.punctuation:
            self.cut[ord(mark)] = not any(mark.encode() in x for x in self.special) and all(
                self._alike(f"word{mark}{x}", "word", f"{mark}{x}") for x in ("", "s", "ll", "..", "word"))
        self.known: dict[bytes, bytes] = {}

    def _alike(self, text: str, *parts: str) -> bool:
        """Whether ``text`` has the tokens that its parts have one by one."""
        whole, *own = self._of_texts([text, *parts])
        return whole.tolist() == np.concatenate(own).tolist()

    def _of_texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.kind) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words, many in one call; a token belongs to the word in which it starts."""
        names = [w.decode("utf-8", "replace") for w in words]
        lines = [" ".join(names[k:k + WORDS_A_LINE]) for k in range(0, len(names), WORDS_A_LINE)]
        for k, line in enumerate(self.tokenizer.encode_batch(lines, add_special_tokens=False)):
            own = slice(k * WORDS_A_LINE, (k + 1) * WORDS_A_LINE)
            ends = np.cumsum([len(x) + 1 for x in names[own]])
            cuts = self.kind.itemsize * np.searchsorted([a for a, _ in line.offsets], ends)
            tokens, at = np.array(line.ids, self.kind).tobytes(), 0
            for word, to in zip(words[own], cuts.tolist(), strict=True):
                self.known[word], at = tokens[at:to], to

    def _of_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, and where each text's begin (one more entry than texts)."""
        upper = (data >= 65) & (data <= 90)
        letter = upper | (data >= 97) & (data <= 122)
        lower = data.tobytes().lower()
        if self.fold and not any(x in lower for x in self.special):
            upper[:-1] &= data[1:] < 128  # an accent may follow as a character of its own
            data = data + np.uint8(32) * upper
        cuts = np.flatnonzero(letter[:-1] & self.cut[data[1:]]) + 1
        starts, ends, _ = word_spans(data, np.sort(np.concatenate([offsets, cuts])))
        firsts = np.searchsorted(starts, offsets)
        if not len(starts):
            return np.empty(0, self.kind), np.zeros(len(offsets), np.int64)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        letters = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
        edges = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        coded = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn([w for w in words if w not in self.known])
        tokens = [self.known[w] for w in words]
        begins = np.append(0, np.cumsum([len(x) for x in tokens]) // self.kind.itemsize).astype(np.int32)
        of_words = pa.ListArray.from_arrays(begins, pa.array(np.frombuffer(b"".join(tokens), self.kind))).take(coded.indices)
        return of_words.values.to_numpy(), of_words.offsets.to_numpy()[firsts].astype(np.int64)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Tokens of each text; null is empty. A very long text is worked on in pieces that end after a word."""
        if not self.by_word:
            return self._of_texts([x or "" for x in texts.to_pylist()])
        data, offsets = flat_bytes(texts)
        if len(data) <= 2 * SLICE_BYTES:
            tokens, at = self._of_slice(data, offsets)
            return [tokens[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        found = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            text = data[a:b]
            found.append(np.concatenate([self._of_slice(text[x:y], np.array([0, y - x]))[0] for x, y in pieces(text, SLICE_BYTES)]))
        return found


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """The encoder that the tasks of one Python worker share."""
    return Encoder(tokenizer)


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, folder: str) -> Iterator[pa.RecordBatch]:
    """Write the records of one task's documents; returns their rows of the index."""
    encode, task = _encoder(tokenizer), TaskContext.get()
    store, root = pa.fs.FileSystem.from_uri(folder)
    part, before, file, out = task.partitionId(), 0, 0, None
    try:
        for batch in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True):
                if out is None:
                    name, offset = f"{part:06d}-{file:04d}-{task.taskAttemptId()}.records", 0
                    store.create_dir(root)
                    out, file = store.open_output_stream(f"{root}/{name}"), file + 1
                record = framed(_packed(doc_id, np.append(ids, np.array([end], ids.dtype))))
                out.write(record)
                rows.append((doc_id, name, offset, len(record), len(ids) + 1, part, before))
                before, offset = before + len(ids) + 1, offset + len(record)
                if offset >= FILE_BYTES:
                    out.close()
                    out = None
            yield _batch(rows, _INDEX)
    finally:
        if out is not None:
            out.close()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.record_batch({name: pa.array(list(x), kinds[kind]) for (name, kind), x in zip(fields, columns, strict=True)})


def write_token_records(docs: DataFrame, tokenizer: str, end: int, folder: str,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, close it with the id ``end``, and write records in ascending order of the documents' ids.

    ``tokenizer`` is a tokenizer's JSON text. ``folder`` is a new folder in a
    store that all tasks can write to. Returns the index as ``read_index`` does.

    Null and empty texts have the end alone. Documents without an id come
    first; among equal ids, equal texts stand together. Each row has a record,
    repeated rows too. Other columns are ignored. An empty table gives an
    empty index. The session's number of shuffle partitions is the least
    number of files of a large table.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    order = [F.col("doc_id").asc_nulls_first(), F.col("__text"), F.col("__row")]
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("__text"), F.monotonically_increasing_id().alias("__row"))
    in_order = texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    written = in_order.mapInArrow(partial(_write, tokenizer=tokenizer, end=end, folder=f"{folder}/records"), _INDEX)
    written.write.option("compression", "zstd").parquet(f"{folder}/index")
    # A number for each task that wrote, so that documents know how many tokens stand before them.
    parts = sorted(spark.read.parquet(f"{folder}/index").groupBy("part").agg(F.sum("n_tokens")).collect())
    firsts = np.append(0, np.cumsum([n for _, n in parts], dtype=np.int64)).tolist()
    spark.createDataFrame([(p, first) for (p, _), first in zip(parts, firsts, strict=False)], "part int, first long").coalesce(1).write.parquet(f"{folder}/parts")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record: ``doc_id``, ``file``, ``offset``, ``length``, ``start`` (tokens of all records before it) and ``n_tokens``."""
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))  # a row for each task that wrote
    return spark.read.parquet(f"{folder}/index").join(parts, "part").select(
        "doc_id", F.concat(F.lit(f"{folder}/records/"), "file").alias("file"), "offset", "length",
        (F.col("first") + F.col("before")).alias("start"), "n_tokens")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start in ((r["file"], r["start"]) for batch in batches for r in batch.to_pylist()):
        store, name = pa.fs.FileSystem.from_uri(path)
        rows, held = [], 0
        with store.open_input_stream(name, buffer_size=1 << 20) as source:
            while (body := read_record(source)) is not None:
                doc_id, ids = _unpacked(body)
                rows.append((doc_id, start, len(ids), ids.tobytes()))
                start, held = start + len(ids), held + 4 * len(ids)
                if held >= SLICE_BYTES:
                    yield _batch(rows, _RECORD)
                    rows, held = [], 0
        yield _batch(rows, _RECORD)


def _read_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted, found = batch.to_pylist(), {}
        for path in {r["file"] for r in wanted}:
            store, name = pa.fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as source:
                for at, start in sorted((r["offset"], r["start"]) for r in wanted if r["file"] == path):
                    source.seek(at)
                    doc_id, ids = _unpacked(read_record(source))
                    found[path, at] = doc_id, start, len(ids), ids.tobytes()
        yield _batch([found[r["file"], r["offset"]] for r in wanted], _RECORD)


def _readers(index: DataFrame) -> int:
    """Tasks for reading the records of ``index``. Its rows are small, so Spark would deal them to too few."""
    return min(TASKS, 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES)


def read_in_order(index: DataFrame) -> DataFrame:
    """All records of the index's files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers.

    Each file is read once from front to back, and its checksums are compared.
    """
    prepare_workers(index.sparkSession)
    files = index.groupBy("file").agg(F.min("start").alias("start"))
    return files.repartition(_readers(index), "file").mapInArrow(_read_files, _RECORD)


def read_shuffled(index: DataFrame, seed: int, rows_at_once: int = 256) -> DataFrame:
    """The records of ``index``, or of a part of it, in a random order that ``seed`` decides; columns as ``read_in_order``."""
    prepare_workers(index.sparkSession)
    place: Column = F.xxhash64(F.lit(seed), "file", "offset")
    index.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_at_once))
    dealt = index.select("file", "offset", "start", place.alias("place")).repartition(_readers(index), "place").sortWithinPartitions("place")
    return dealt.drop("place").mapInArrow(_read_offsets, _RECORD)


def read_tokenizer(folder: str | None = None) -> str:
    """JSON text of the public tokenizer in ``folder`` (by default, TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token records and read back: place, number and checksum of each one's tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    index = write_token_records(docs, read_tokenizer(), 1, scratch_path(spark, "token_records"))
    return read_in_order(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
