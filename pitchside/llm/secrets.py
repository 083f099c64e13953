"""Secret scans that link the parts of a credential.

Some strings are secrets by their form alone. Others are weak: a long random
value, an account name or an address means little by itself. An interval join
over scopes (a few lines around each part) reports weak parts only where
complementary ones meet.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pitchside.llm.text import text_slices
from pitchside.llm.workers import prepare_workers

#: Characters around a part in which its counterparts are looked for.
SCOPE = 200

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Parts that count only together.
_IDENTIFIER = re.compile(r"""(?ai)\b(?:client_?id|access_?key_?id|account_?id|user_?name|login)["']?\s*[:=]\s*["']?([\w.@+-]{3,})""")
_VALUE = re.compile(r"(?a)(?<![\w+/=-])[\w+/-]{32,}={0,2}(?![\w+/=-])")
_ENDPOINT = re.compile(r"(?ai)\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|ssh)://[\w.:@/-]*\w")


class Span(NamedTuple):
    """A part of a text that belongs to a credential; ``end`` is exclusive."""

    start: int
    kind: str
    end: int


#: Order of spans that start together.
KINDS = ("assign", "access", "hex", "identifier", "value", "endpoint")


def strong_spans(text: str) -> list[Span]:
    """Secrets by form alone: assignments with 6 or more characters, access identifiers and long hex runs."""
    found = [Span(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [Span(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    return found + [Span(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def _is_random(value: str) -> bool:
    return (any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)
            and len(set(value)) >= 12)


def meeting(ones: list[Span], others: list[Span]) -> tuple[set[Span], set[Span]]:
    """Spans of either list whose scope reaches one of the other, by one sweep over both in order of start."""
    met: tuple[set[Span], set[Span]] = set(), set()
    latest: list[Span | None] = [None, None]  # of each list, the one that ends last so far
    first: list[list[Span]] = [[], []]  # of each list, those that wait for a counterpart
    for span, side in sorted([(x, 0) for x in ones] + [(x, 1) for x in others]):
        other = latest[1 - side]
        if other and span.start - other.end <= SCOPE:
            met[side].add(span)
            met[1 - side].update(x for x in first[1 - side] if span.start - x.end <= SCOPE)
            first[1 - side].clear()
        else:
            first[1 - side].clear()  # whatever waits is out of reach of all that follow
        first[side].append(span)
        if latest[side] is None or span.end > latest[side].end:
            latest[side] = span
    return met


def _begins_inside(span: Span, others: list[Span]) -> bool:
    """Whether one of ``others``, which are in order and don't overlap, covers the start of a span."""
    at = bisect_left(others, (span.start + 1,))
    return at > 0 and others[at - 1].end > span.start


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts next to complementary ones: a secret with an identifier or an endpoint of its own.

    A long value that is a piece of an address, such as its path, is no secret beside that address.
    """
    taken = sorted(strong)
    reach = list(accumulate((x.end for x in taken), max, initial=0))  # of all spans before each
    values = [Span(m.start(), "value", m.end()) for m in _VALUE.finditer(text) if _is_random(m[0])]
    values = [x for x in values if reach[bisect_left(taken, (x.end,))] <= x.start]
    names = [Span(m.start(), "identifier", m.end()) for m in _IDENTIFIER.finditer(text)]
    ends = [Span(m.start(), "endpoint", m.end()) for m in _ENDPOINT.finditer(text)] if values or strong else []
    if not values and not (strong and (names or ends)):
        return []
    identifiers = names + [x for x in strong if x.kind == "access"]
    secrets = values + [x for x in strong if x.kind != "access"]
    by_name, named = meeting(secrets, identifiers)
    by_end, ended = meeting([x for x in secrets if x.kind != "value" or x in by_name or not _begins_inside(x, ends)], ends)
    return sorted({x for x in by_name | named | by_end | ended if x.kind in ("identifier", "value", "endpoint")})


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{x.kind}:{x.start}:{x.end}" for x in sorted(spans, key=lambda x: (x.start, KINDS.index(x.kind))))


_FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in each whole ``text``, in code points.

    Returns ``doc_id``, the number of spans of each kind that is a secret by
    form alone, a digest of those, and ``spans``: all of them, with the weak
    parts that the links add, as ``kind:start:end``. A null text is empty and
    has none. Every row gives one row; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                strong = strong_spans(text or "")
                spans = strong + linked_spans(text or "", strong)
                kinds = [x.kind for x in strong]
                rows.append((*map(kinds.count, KINDS[:3]), hashlib.sha256(_joined(strong).encode()).hexdigest(), _joined(spans)))
            columns = list(zip(*rows, strict=True))
            yield pa.record_batch([batch["doc_id"], *(pa.array(x, pa.int64()) for x in columns[:3]),
                                   *(pa.array(x, pa.string()) for x in columns[3:])],
                                  ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(run, _FOUND)


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
