"""How likely texts are under a language model learned from the corpus itself.

A word's probability is a mixture: how often it stands in the training texts,
and what a causal self-attention model over subwords expects after the words
before it. Words that no training text holds count as one outcome. Word counts cover all training texts and may be of any
number, so they never meet in one place: texts are scored in slices, and each
slice asks for the counts of its own words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm import attention
from pitchside.llm.attention import CLASSES, Run, Weights, Words
from pitchside.llm.quality import one_in
from pitchside.llm.text import flat_bytes, text_slices, word_hashes, word_spans
from pitchside.llm.workers import prepare_workers, stored
from pitchside.session import materialize

PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Learning rate of each round; after a round, what the tasks learned is averaged.
RATES = (0.02, 0.01, 0.004)
#: Share of plain word counts in the mixture.
COUNTED = 0.2
#: Share of word counts, rather than spelling, in what tells words of one class apart.
KNOWN = 0.9
#: Distinct words of slices whose counts are added up in one task, about.
BUCKET_WORDS = 1_000_000

_END_WORD = np.uint64(0x5EED)  # stands for the end of a text among word hashes


class Subwords:
    """Subword numbers of words; made anew in each task from the vocabulary's ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.sizes = np.zeros(self.end + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(x) for x in ranks]

    def of_words(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of all words (of these sizes), each with a space before it, and where each word's begin."""
        if not words:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        # A subword never spans two words, so byte counts tell where words begin.
        numbers = self.encoding.encode_to_numpy(b" ".join([b"", *words]).decode("utf-8", "replace")).astype(np.int64)
        begins = np.append(0, np.cumsum(sizes + 1))
        return numbers, np.searchsorted(np.append(0, np.cumsum(self.sizes[numbers])), begins)


class TextSlice(NamedTuple):
    """Words of some texts, and how the distinct ones are spelled in subwords."""

    distinct: np.ndarray  # sorted word hashes, end mark included
    words: np.ndarray  # index in ``distinct`` of every word, an end mark after each text
    firsts: np.ndarray  # of each text, the first of ``words``
    subwords: np.ndarray  # of each distinct word in turn
    begin: np.ndarray  # of each distinct word, its first subword


def read_slice(texts: pa.Array, subwords: Subwords) -> TextSlice:
    """Each distinct word is split into subwords once, however often it stands in the slice."""
    data, offsets = flat_bytes(texts)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    starts, ends, firsts = word_spans(data, offsets)
    distinct, seen, index = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    numbers, begin = subwords.of_words([raw[a:b] for a, b in zip(starts[seen].tolist(), ends[seen].tolist(), strict=True)],
                                       ends[seen] - starts[seen])
    end = int(np.searchsorted(distinct, _END_WORD))
    index += index >= end
    words = np.insert(index, firsts[1:], end)
    numbers = np.insert(numbers, begin[end], subwords.end)
    begin = np.concatenate([begin[:end + 1], begin[end:] + 1])
    return TextSlice(np.insert(distinct, end, _END_WORD), words, firsts + np.arange(len(firsts)), numbers, begin)


class LanguageModel(NamedTuple):
    """Chances of a word's beginning, given the words before it, and of each subword after another.

    A word's probability is that of the class of its first subword, times its
    share of the class: partly by how often training texts hold it, partly by
    its spelling, which is the share of its first subword, times the chance of
    each further one after the one before it, and of the word's end after the
    last. The chances at each of these steps add up to one, and so do those of
    all words and the text's end.
    """

    leads: np.ndarray  # class of each subword that begins a word
    sizes: np.ndarray  # words of each class in training texts
    pairs: np.ndarray  # log chances of [class, class of the next word]
    shares: np.ndarray  # log share of each first subword in its class
    inner: np.ndarray  # class of each subword that another follows
    steps: np.ndarray  # log chances of [class, next subword or the word's end] within a word
    weights: Weights

    def spellings(self, subwords: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log probability of each distinct word given the class of its first subword."""
        end = len(self.leads) - 1
        following = np.append(subwords[1:], end)
        following[begin[1:] - 1] = end
        inside = np.where(subwords == end, 0.0, self.steps[self.inner[subwords], following])
        return np.add.reduceat(inside, begin[:-1]) + self.shares[subwords[begin[:-1]]]

    def chances(self, words: np.ndarray, firsts: np.ndarray, subwords: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each word given those before it in its text; ``counts`` of each distinct one in training texts."""
        texts, classes = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), self.leads[subwords[begin[:-1]]]
        found = attention.log_probabilities(self.weights, self.pairs, _spelled(subwords, begin), _run(words, texts, classes))
        shares = KNOWN * counts / np.maximum(self.sizes[classes], 1) + (1 - KNOWN) * np.exp(self.spellings(subwords, begin))
        return np.exp(found) * shares[words]


def _spelled(subwords: np.ndarray, begin: np.ndarray) -> Words:
    """Distinct subwords of each distinct word, so that even an endless word has few."""
    width = int(subwords.max()) + 1
    both = np.sort(np.repeat(np.arange(len(begin) - 1), np.diff(begin)) * width + subwords)
    both = both[np.append(True, both[1:] != both[:-1])]
    return Words(both % width, np.searchsorted(both, np.arange(len(begin)) * width))


def _run(words: np.ndarray, texts: np.ndarray, classes: np.ndarray) -> Run:
    """What stands before each word: the word before it, or the end mark of the text before."""
    before = np.append(words[-1:], words[:-1])
    return Run(before, texts, classes[before], classes[words])


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the public subword vocabulary in ``folder`` (by default, TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def _blobs(**columns: list) -> pa.RecordBatch:
    return pa.record_batch({k: pa.array(v, pa.binary() if v and isinstance(v[0], bytes) else pa.int64()) for k, v in columns.items()})


#: Columns of a stored slice and the type of the numbers in each; ``trains`` marks the texts to learn from.
STORED = {"distinct": np.uint64, "counts": np.uint32, "words": np.uint32, "firsts": np.uint32, "subwords": np.uint32,
          "begin": np.uint32, "trains": np.bool_}


def _packed(column: str, numbers: np.ndarray) -> bytes:
    """Numbers as a stored slice holds them; of offsets only the steps between them, which compress well."""
    return (np.diff(numbers) if column in ("firsts", "begin") else numbers).astype(STORED[column]).tobytes()


def _unpacked(column: str, stored: pa.Buffer | bytes) -> np.ndarray:
    """What ``_packed`` was given; whole numbers other than hashes as signed ones."""
    numbers = np.frombuffer(stored, STORED[column])
    if column in ("firsts", "begin"):
        return np.append(0, np.cumsum(numbers, dtype=np.int64))
    return numbers.astype(np.int64) if numbers.dtype == np.uint32 else numbers


def store_slices(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Texts (``doc_id``, ``held_out``, ``text``) as slices of numbered words, with the counts of those to learn from."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks)
        for batch in text_slices(batches):
            part = read_slice(batch["text"], subwords)
            trains = ~batch["held_out"].to_numpy(zero_copy_only=False)
            counts = np.bincount(part.words[np.repeat(trains, np.diff(part.firsts))], minlength=len(part.distinct))
            rows = pa.table(batch.select(["doc_id", "held_out"]))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as out:
                out.write_table(rows)
            kept = part._asdict() | {"counts": counts, "trains": trains}
            yield _blobs(n=[len(part.distinct)], ids=[sink.getvalue().to_pybytes()],
                         **{c: [_packed(c, kept[c])] for c in STORED})

    slices = texts.mapInArrow(read, "n long, ids binary, " + ", ".join(f"{c} binary" for c in STORED))
    return stored(slices.withColumn("slice", F.monotonically_increasing_id()), "word-slices")


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The arrays of each stored slice."""
    for batch in batches:
        for k in range(len(batch)):
            yield {c: _unpacked(c, batch[c][k].as_buffer()) for c in batch.schema.names}


def _summed_counts(slices: DataFrame, columns: list[str], size: int, count: Callable[[dict[str, np.ndarray]], np.ndarray]) -> np.ndarray:
    """Sum over all slices of ``size`` counts each, which are added up in every task first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for part in _stored(batches):
            total += count(part)
        seen = np.flatnonzero(total)
        yield _blobs(place=seen.tolist(), n=total[seen].astype(np.int64).tolist())

    found = slices.select(columns).mapInArrow(add, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[found["place"].to_numpy()] = found["n"].to_numpy()
    return total


def _frequent(counts: np.ndarray) -> np.ndarray:
    """A class of its own for the last subword number, the end mark, and for each frequent one; the rest share one."""
    classes = np.full(len(counts), CLASSES - 1)
    classes[np.argsort(-np.append(counts[:-1], np.inf), kind="stable")[:CLASSES - 1]] = np.arange(CLASSES - 1)
    return classes


def _learned_words(part: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words of the texts to learn from, and the text of each."""
    texts = np.repeat(np.arange(len(part["trains"])), np.diff(part["firsts"]))
    learned = part["trains"][texts]
    return part["words"][learned], texts[learned]


def train_language_model(slices: DataFrame, size: int) -> LanguageModel:
    """Learn from stored slices; subwords are numbered below ``size``, the last number being the end mark.

    Counts and attention cover every text: tasks train on all words of their
    own texts and their weights are averaged, three times.
    """
    spelling = ["counts", "subwords", "begin"]

    def count_subwords(part: dict[str, np.ndarray]) -> np.ndarray:
        every = np.bincount(part["subwords"], np.repeat(part["counts"], np.diff(part["begin"])), size)
        return np.append(np.bincount(part["subwords"][part["begin"][:-1]], part["counts"], size), every)

    first, every = np.split(_summed_counts(slices, spelling, 2 * size, count_subwords), 2)
    leads, inner = _frequent(first), _frequent(every)

    def count_steps(part: dict[str, np.ndarray]) -> np.ndarray:
        subwords, begin = part["subwords"], part["begin"]
        following = np.append(subwords[1:], size - 1)
        following[begin[1:] - 1] = size - 1
        times = np.repeat(part["counts"], np.diff(begin)) * (subwords != size - 1)
        return np.bincount(inner[subwords] * size + following, times, CLASSES * size)

    def count_pairs(part: dict[str, np.ndarray]) -> np.ndarray:
        words, texts = _learned_words(part)
        run = _run(words, texts, leads[part["subwords"][part["begin"][:-1]]])
        return np.bincount(run.classes * CLASSES + run.following, minlength=CLASSES**2)

    table = _summed_counts(slices, spelling, CLASSES * size, count_steps).reshape(CLASSES, size)
    usual = (table.sum(axis=0) + 0.1) / (table.sum() + 0.1 * size)
    steps = np.log((table + 20 * usual) / (table.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
    table = _summed_counts(slices, ["words", "firsts", "trains", "subwords", "begin"], CLASSES**2, count_pairs).reshape(CLASSES, CLASSES)
    common = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * CLASSES)
    pairs = np.log((table + 5 * common) / (table.sum(axis=1, keepdims=True) + 5)).astype(np.float32)
    shares = np.log((first + 0.1) / np.bincount(leads, first + 0.1, CLASSES)[leads])

    weights = attention.first_weights(size)
    weights.vectors[every == 0] = 0  # nothing is known of subwords that no training text holds
    for rate in RATES:
        weights = _averaged_step(slices, leads, weights, pairs, rate)
    return LanguageModel(leads, np.bincount(leads, first, CLASSES), pairs, shares, inner, steps, weights)


def _averaged_step(slices: DataFrame, leads: np.ndarray, weights: Weights, pairs: np.ndarray, rate: float) -> Weights:
    """Weights after each task has trained on its own texts; a subword's vectors count as often as a task has met it."""
    width, size = weights.vectors.shape[1], len(leads)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, met = weights, np.zeros(size)
        for part in _stored(batches):
            words, texts = _learned_words(part)
            subwords, begin = part["subwords"], part["begin"]
            own = attention.train(own, pairs, _spelled(subwords, begin), _run(words, texts, leads[subwords[begin[:-1]]]), rate)
            met += np.bincount(subwords, np.repeat(part["counts"], np.diff(begin)), size)
        if met.any():
            seen = np.flatnonzero(met)
            shared = np.concatenate([own.out.ravel(), own.distance])
            shared = np.append(shared, np.zeros(-len(shared) % width, np.float32)).reshape(-1, width)
            table = np.concatenate([own.vectors[seen], shared]).astype(float)
            places = np.append(seen, size + np.arange(len(shared)))
            yield pa.record_batch({"place": pa.array(places), "n": pa.array(np.append(met[seen], np.full(len(shared), met.sum()))),
                                   **{f"w{k}": pa.array(table[:, k]) for k in range(width)}})

    columns = [f"w{k}" for k in range(width)]
    found = (slices.select("counts", "words", "firsts", "subwords", "begin", "trains")
             .mapInArrow(step, "place long, n double, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("place").agg(*(F.expr(f"sum({c} * n) / sum(n) AS {c}") for c in columns)).toArrow())
    if not len(found):
        return weights
    places, table = found["place"].to_numpy(), np.column_stack([found[c].to_numpy() for c in columns]).astype(np.float32)
    vectors = weights.vectors.copy()
    vectors[places[places < size]] = table[places < size]
    shared = table[places >= size][np.argsort(places[places >= size])].ravel()
    out, distance = np.split(shared[:weights.out.size + weights.distance.size], [weights.out.size])
    return Weights(vectors, out.reshape(weights.out.shape), distance)


def score_texts(docs: DataFrame, held_out: Column, ranks: dict[bytes, int]) -> DataFrame:
    """log10 probabilities of every whole text, learned from rows for which ``held_out`` doesn't hold.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those that training texts hold), ``train_tokens``,
    ``base_score`` (by smoothed word counts alone) and ``score`` (by the
    mixture). A null text is empty: only its end is scored. A null
    ``held_out`` counts as training. Every row gives one row, also where ids
    repeat; other columns are ignored. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    slices = store_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), ranks)
    model = train_language_model(slices, max(ranks.values()) + 2)
    n_slices, n_words = slices.agg(F.count("n"), F.sum("n")).first()
    cores = spark.sparkContext.defaultParallelism
    buckets = max(cores, (n_words or 0) // BUCKET_WORDS)
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, distinct, counts in zip(*(batch[c].to_pylist() for c in ("slice", "distinct", "counts")), strict=True):
                distinct, counts = np.frombuffer(distinct, np.uint64), np.frombuffer(counts, np.uint32)
                bucket = np.searchsorted(edges, distinct, side="right")
                needed, at = np.unique(bucket, return_index=True)  # a slice asks only where its words are
                yield _blobs(slice=[number] * len(needed), bucket=needed.tolist(), distinct=[x.tobytes() for x in np.split(distinct, at[1:])],
                             counts=[x.tobytes() for x in np.split(counts, at[1:])])

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, np.uint64) for x in table["distinct"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
        words, index = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(index, counts, len(words)).astype(np.int64)
        answers = np.split(total[index], np.cumsum([len(x) for x in asked])[:-1])
        return pa.table({"slice": table["slice"], "bucket": table["bucket"], "totals": pa.array([x.tobytes() for x in answers], pa.binary()),
                         "all_words": pa.array(np.full(len(asked), total.sum())), "all_distinct": pa.array(np.full(len(asked), (total > 0).sum()))})

    answers = materialize(slices.select("slice", "distinct", "counts").mapInArrow(ask, "slice long, bucket long, distinct binary, counts binary")
                          .groupBy("bucket").applyInArrow(answer, "slice long, bucket long, totals binary, all_words long, all_distinct long"))
    sums = answers.groupBy("bucket").agg(F.first("all_words").alias("w"), F.first("all_distinct").alias("d")).agg(F.sum("w"), F.sum("d")).first()
    train_tokens, vocabulary = (int(x or 0) for x in sums)
    floor = np.log10(train_tokens + 0.1 * (vocabulary + 1))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                totals = np.concatenate([np.frombuffer(x["totals"], np.int64) for x in row["answers"]])
                words, firsts, subwords, begin = (_unpacked(c, row[c]) for c in ("words", "firsts", "subwords", "begin"))
                base = (np.log10(totals + 0.1) - floor)[words]
                mixed = np.log10(COUNTED * 10**base + (1 - COUNTED) * model.chances(words, firsts, subwords, begin, totals))
                with pa.ipc.open_stream(row["ids"]) as ids:
                    rows = ids.read_all()
                known = np.add.reduceat((totals > 0)[words].astype(np.int64), firsts[:-1])
                yield pa.record_batch([*(rows[c].combine_chunks() for c in ("doc_id", "held_out")), pa.array(np.diff(firsts)), pa.array(known),
                                       pa.array(np.full(len(known), train_tokens)), *(pa.array(np.add.reduceat(x, firsts[:-1])) for x in (base, mixed))],
                                      ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    replies = answers.groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("bucket", "totals"))).alias("answers"))
    asked = slices.select("slice", "ids", "firsts", "words", "subwords", "begin").repartition(max(cores, n_slices // 4), "slice")
    return asked.join(replies, "slice").mapInArrow(
        finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark, folder: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them is held out from learning."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), one_in(10, F.col("doc_id")), read_ranks())
