"""Long repeated passages by merging sorted suffixes.

A string of 100 bytes contains a 16-byte gram with the smallest hash, its
anchor, wherever it stands. So only suffixes that start at anchors need
sorting, one for each run of windows that share an anchor, and only where that
gram occurs twice. Of equal texts only the first takes part; the others repeat
it from end to end. Tasks sort their own suffixes and exchange them front-coded
(each as what it adds to the one before); a loser tree merges the runs and
never compares again what two suffixes are known to share.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.text import flat_bytes, mixed, text_slices
from pitchside.llm.workers import prepare_workers, stored

LENGTH, GRAM = 100, 16
#: Suffixes merged in one task, about, and most of them that are sampled to cut the order into ranges.
TASK_SUFFIXES, SAMPLES = 200_000, 20_000
#: Rows that a merge gathers before it hands them on, about.
MERGED_ROWS = 50_000
#: Bytes of text whose grams are compared in one task, about.
BUCKET_BYTES = 64 << 20
#: Windows that share an anchor: half a hash of its gram, the text, the first window, their number, the anchor's distance.
RUN = np.dtype([("gram", "<u4"), ("doc", "<i8"), ("start", "<i4"), ("windows", "u1"), ("anchor", "u1")])


class Suffix(NamedTuple):
    """The bytes of a run of windows from their anchor on, then those before it; where the run starts, and its windows."""

    key: bytes
    doc: int
    start: int
    windows: int


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram, first window start, number of windows and anchor of each run of windows that share an anchor."""
    size = len(data) - LENGTH + 1
    if size <= 0:
        return tuple(np.empty((4, 0), np.int64))
    padded = np.append(data, np.zeros(GRAM, np.uint8))
    low, high = (np.ndarray(len(data), "<u8", padded, at, (1,)) for at in (0, 8))
    grams = mixed(low * np.uint64(0x9E3779B97F4A7C15) + mixed(high + np.uint64(1)))
    place = np.uint64((1 << len(data).bit_length()) - 1)
    least = (grams & ~place) | np.arange(len(data), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, LENGTH - GRAM + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    anchors = (least[:size] & place).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, np.maximum(offsets[:-1], offsets[1:] - LENGTH + 1), 1)
    np.add.at(change, offsets[1:], -1)
    inside = np.cumsum(change)[:size] == 0  # the window ends in the text where it starts
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]))
    starts = np.flatnonzero(new)
    counts, held = np.diff(np.append(starts, size)), inside[starts]
    return grams[anchors[starts]][held].view(np.int64), starts[held], counts[held], anchors[starts][held]


def shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def front_coded(run: list[Suffix]) -> dict[str, bytes]:
    """A sorted run: of each suffix the length shared with the one before it, and the rest."""
    before, common = b"", []
    for x in run:
        common.append(shared(before, x.key, 0))
        before = x.key
    rest = [x.key[k:] for x, k in zip(run, common, strict=True)]
    numbers = np.array([(k, len(r), x.doc, x.start, x.windows) for k, r, x in zip(common, rest, run, strict=True)], np.int64)
    return {"numbers": numbers.T.tobytes(), "rest": b"".join(rest)}


def decoded(numbers: bytes, rest: bytes) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of a front-coded run, each with the length it shares with the one before."""
    key, at = b"", 0
    for common, size, doc, start, windows in np.frombuffer(numbers, np.int64).reshape(5, -1).T.tolist():
        key, at = key[:common] + rest[at:at + size], at + size
        yield common, Suffix(key, doc, start, windows)


def merged(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """All suffixes in order by a loser tree, each with the length it shares with the one before.

    Every head knows what it shares with the last suffix put out. The one that
    shares more comes first; only heads that share equally much are compared,
    from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[tuple[int, Suffix] | None] = [next(x, None) for x in runs] + [None] * (size - len(runs))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        one, other = heads[a], heads[b]
        if one is None or other is None:
            return (b, a) if one is None else (a, b)
        if one[0] != other[0]:
            return (a, b) if one[0] > other[0] else (b, a)
        x, y = one[1].key, other[1].key
        common = shared(x, y, one[0])
        first, last = (a, b) if x[common:common + 1] <= y[common:common + 1] else (b, a)
        heads[last] = (common, heads[last][1])
        return first, last

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _packed(docs: DataFrame) -> DataFrame:
    """Whole texts in compressed form, which makes moving them cheaper."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [x or b"" for x in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([len(x) for x in texts], pa.int64()),
                                   pa.array([pa.compress(x, "zstd", asbytes=True) for x in texts], pa.binary())], ["doc_id", "size", "packed"])

    return docs.mapInArrow(run, "doc_id long, size long, packed binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    for size, packed in zip(batch["size"].to_pylist(), batch["packed"].to_pylist(), strict=True):
        yield pa.decompress(packed, size, "zstd", asbytes=True) if size else b""


def _stretches(keys: np.ndarray, runs: np.ndarray, key: str) -> pa.RecordBatch:
    """One row for each stretch of equal keys, with its runs as bytes."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    ends = np.append(starts, len(keys)).astype(np.int32) * RUN.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(runs.tobytes())])
    return pa.record_batch([pa.array(keys[starts].astype(np.int64)), packed], [key, "runs"])


def _runs_by_gram(docs: DataFrame, buckets: int) -> DataFrame:
    """The runs of all texts, dealt to buckets by their gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = flat_bytes(batch["text"])
            grams, starts, counts, anchors = anchored_runs(data, offsets)
            text = np.searchsorted(offsets, starts, side="right") - 1
            found = np.empty(len(grams), RUN)
            hashes = mixed(grams.view(np.uint64))
            found["gram"], found["doc"] = hashes >> np.uint64(32), batch["doc_id"].to_numpy(zero_copy_only=False)[text]
            found["start"], found["windows"], found["anchor"] = starts - offsets[text], counts, anchors - starts
            bucket = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            yield _stretches(bucket[order], found[order], "bucket")

    return docs.mapInArrow(run, "bucket long, runs binary")


def _repeated_grams(table: pa.Table) -> pa.Table:
    """The runs of a bucket whose gram occurs more than once, by text."""
    runs = np.frombuffer(b"".join(table["runs"].to_pylist()), RUN)
    runs = runs[np.argsort(runs["gram"], kind="stable")]
    same = runs["gram"][1:] == runs["gram"][:-1]
    runs = runs[np.append(False, same) | np.append(same, False)] if len(runs) else runs
    runs = runs[np.argsort(runs["doc"], kind="stable")]
    return pa.Table.from_batches([_stretches(runs["doc"], runs, "doc_id")])


_FOUND = "doc_id long, start long, windows long, digest long, numbers binary, rest binary, n long"


def _rows(ranges: list[tuple], run: dict[str, bytes] | None = None, count: int = 0) -> pa.RecordBatch:
    columns = list(zip(*ranges, strict=True)) if ranges else [()] * 4
    blank = [None] * len(ranges)
    last = [None] if run else []
    return pa.record_batch([*(pa.array([*c, *last], pa.int64()) for c in columns),
                            *(pa.array([*blank, *([run[k]] if run else [])], pa.binary()) for k in ("numbers", "rest")),
                            pa.array([*blank, *([count] if run else [])], pa.int64())],
                           ["doc_id", "start", "windows", "digest", "numbers", "rest", "n"])


def _first_of_equals(suffixes: Iterator[tuple[bool, Suffix]], repeated: list[tuple]) -> Iterator[Suffix]:
    """The earliest of each group of equal suffixes; the others go to ``repeated``."""
    best = None
    for same, x in suffixes:
        if best is not None and same:
            if (x.doc, x.start) != (best.doc, best.start):
                best, later = (x, best) if (x.doc, x.start) < (best.doc, best.start) else (best, x)
                repeated.append((later.doc, later.start, later.windows, None))
            continue
        if best is not None:
            yield best
        best = x
    if best is not None:
        yield best


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One front-coded run of distinct suffixes for some texts; what repeats among them is found at once."""
    held: list[Suffix] = []

    def finish() -> pa.RecordBatch:
        held.sort()
        repeated: list[tuple] = []
        pairs = ((k > 0 and held[k - 1].key == x.key, x) for k, x in enumerate(held))
        run = list(_first_of_equals(pairs, repeated))
        held.clear()
        return _rows(repeated, front_coded(run), len(run))

    for batch in batches:
        for doc, text, runs in zip(batch["doc_id"].to_pylist(), _unpacked(batch), batch["runs"].to_pylist(), strict=True):
            for _, _, start, windows, anchor in np.unique(np.frombuffer(b"".join(runs), RUN)).tolist():
                end, at = start + windows - 1 + LENGTH, start + anchor
                if end <= len(text):  # else it is of another text with this id
                    held.append(Suffix(text[at:end] + text[start:at] + bytes([anchor]), doc, start, windows))
            if len(held) > TASK_SUFFIXES // 4:
                yield finish()
    if held:
        yield finish()


def _digest(window: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), signed=True)


def _most_shared(keys: list[bytes]) -> list[int]:
    """The longest prefix that each string shares with any other; in sorted order, with a neighbour."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    common = [0, *(shared(keys[a], keys[b], 0) for a, b in zip(order[:-1], order[1:], strict=True)), 0]
    result = [0] * len(keys)
    for k, x in enumerate(order):
        result[x] = max(common[k], common[k + 1])
    return result


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal suffixes of all runs of a range; windows of those that only share their gram, as digests."""
    repeated: list[tuple] = []
    runs = [decoded(a, b) for batch in batches for a, b in zip(batch["numbers"].to_pylist(), batch["rest"].to_pylist(), strict=True)]
    last = [b""]

    def pairs() -> Iterator[tuple[bool, Suffix]]:
        for common, x in merged(runs):
            yield common == len(x.key) == len(last[0]), x
            last[0] = x.key

    windows: list[tuple] = []
    group: list[Suffix] = []
    opens = True  # the range may begin or end within a gram

    def finish(closes: bool) -> None:
        if len(group) > 1 or opens or closes:
            befores = [x.key[len(x.key) - 1 - x.key[-1]:-1] for x in group]
            after, before = [LENGTH] * len(group), [LENGTH] * len(group)
            if not (opens or closes):  # a window can only repeat within what its suffix shares with others on both sides
                after, before = _most_shared([x.key for x in group]), _most_shared([x[::-1] for x in befores])
            for x, text, right, left in zip(group, befores, after, before, strict=True):
                anchor = len(text)
                low, high = max(0, anchor - left), min(x.windows, anchor - LENGTH + right + 1)
                if low < high:
                    text += x.key[:-1 - anchor]
                    windows.extend((x.doc, x.start + k, 1, _digest(text[k:k + LENGTH])) for k in range(low, high))
        group.clear()

    for x in _first_of_equals(pairs(), repeated):
        if group and group[0].key[:GRAM] != x.key[:GRAM]:
            finish(False)
            opens = False
        group.append(x)
        if len(repeated) + len(windows) > MERGED_ROWS:  # a suffix can have dozens of windows
            yield _rows(repeated + windows)
            repeated.clear()
            windows.clear()
    finish(True)
    yield _rows(repeated + windows)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(_unpacked(batch), batch["ranges"].to_pylist(), strict=True):
            spans: list[list[int]] = []
            for r in sorted(ranges or [], key=lambda r: r["start"]):
                end = min(r["start"] + r["windows"] - 1 + LENGTH, len(text))
                if spans and r["start"] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                elif r["start"] < end:
                    spans.append([r["start"], end])
            edges = [0, *(x for span in spans for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.record_batch([batch["doc_id"], *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.string()),
                               pa.array(columns[4], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _later_copies(docs: DataFrame) -> DataFrame:
    """Texts that equal one with a smaller id, with their bytes."""
    texts = docs.selectExpr("doc_id", "octet_length(text) AS size", "unhex(sha2(text, 256)) AS same").where(f"size >= {LENGTH}")
    first = texts.groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return texts.join(first, "same").where("doc_id > first").select("doc_id", "size")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the bytes of any 100-byte string that also starts earlier.

    Earlier is in a document with a smaller ``doc_id``, or before in the same
    one. Strings are judged on the texts as given. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept``, the remaining bytes. Null texts are empty
    and, like all shorter than 100 bytes, stay as they are. Repeated rows
    count as one document and get the same result; ids must tell other rows apart. Rows without an id take no part
    and are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").where("doc_id IS NOT NULL")
    copies = stored(_later_copies(docs), "repeats")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    wanted = (_runs_by_gram(docs, buckets).groupBy("bucket").applyInArrow(_repeated_grams, "doc_id long, runs binary")
              .groupBy("doc_id").agg(F.collect_list("runs").alias("runs")).join(copies, "doc_id", "left_anti"))
    found = stored(_packed(docs).join(wanted, "doc_id").select("doc_id", "size", "packed", "runs").mapInArrow(_sort_suffixes, _FOUND), "repeats")

    sorted_runs = found.where("numbers IS NOT NULL").select("numbers", "rest", "n")
    total = sorted_runs.agg(F.sum("n")).first()[0] or 0
    each = max(1, total // SAMPLES)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["numbers"].to_pylist(), batch["rest"].to_pylist(), strict=True):
                yield pa.record_batch({"key": pa.array([x.key for k, (_, x) in enumerate(decoded(a, b)) if k % each == each // 2], pa.binary())})

    keys = sorted(bytes(r["key"]) for r in sorted_runs.select("numbers", "rest").mapInArrow(sample, "key binary").collect())
    ranges = max(1, min(len(keys), max(2 * spark.sparkContext.defaultParallelism, total // TASK_SUFFIXES)))
    cuts = [keys[k * len(keys) // ranges] for k in range(1, ranges)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["numbers"].to_pylist(), batch["rest"].to_pylist(), strict=True):
                run = [x for _, x in decoded(a, b)]
                at = [0, *(bisect_left(run, c, key=lambda x: x.key) for c in cuts), len(run)]
                for k, (low, high) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    if low < high:
                        part = front_coded(run[low:high])
                        yield pa.record_batch({"range": pa.array([k], pa.int64()), **{c: pa.array([x], pa.binary()) for c, x in part.items()}})

    merged_rows = stored(sorted_runs.select("numbers", "rest").mapInArrow(cut, "range long, numbers binary, rest binary")
                         .groupBy("range").applyInArrow(_merge, _FOUND), "repeats")
    windows = merged_rows.where("digest IS NOT NULL").select("digest", "doc_id", "start")
    first = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, "digest").where(F.struct("doc_id", "start") != F.col("first")).selectExpr("doc_id", "start", "1L AS windows")
    whole = found.union(merged_rows).where("digest IS NULL AND doc_id IS NOT NULL").select("doc_id", "start", "windows")
    copied = copies.selectExpr("doc_id", "0L AS start", f"size - {LENGTH - 1}L AS windows")
    removed = whole.union(later).union(copied).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))
    return _packed(docs).join(removed, "doc_id", "left").select("doc_id", "size", "packed", "ranges").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark, folder: str) -> DataFrame:
    """What remains of each document without its repeated passages."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
