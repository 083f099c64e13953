"""The redelivery rule against a plain sequential fold, on arrivals built here."""

from __future__ import annotations

import datetime as dt
import random

from pitchside.operators import dedupe

HOUR = 3600


def _arrivals(seed: int) -> list[tuple]:
    """Made-up arrivals: a few IDs redelivered at random gaps (many under six
    hours, so long chains form), ID-less rows, whole repeated rows and IDs
    shared across matches."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1)
    rows, seq = [], 0
    for key in ["a", "b", "c", "", None, "A", "a "]:
        t = 0
        for _ in range(rng.randint(1, 40)):
            t += rng.choice([1, 60, 2 * HOUR, 4 * HOUR, 5 * HOUR + 3599, 6 * HOUR, 7 * HOUR])
            seq += 1
            row = (key, f"m{rng.randint(1, 3)}", seq, start + dt.timedelta(seconds=t))
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    return rows


def _expected(rows: list[tuple]) -> set[int]:
    kept, last = set(), {}
    seen = set()
    for event_id, match_id, seq, ts in sorted(set(rows), key=lambda r: (r[3], r[2], r[1])):
        if seq in seen:
            continue
        seen.add(seq)
        if not event_id:
            kept.add(seq)
        elif event_id not in last or (ts - last[event_id]).total_seconds() >= 6 * HOUR:
            kept.add(seq)
            last[event_id] = ts
    return kept


def test_dedupe_equals_sequential_fold(spark):
    for seed in range(5):
        rows = _arrivals(seed)
        df = spark.createDataFrame(rows, "event_id string, match_id string, seq long, ingest_ts timestamp")
        got = [r["seq"] for r in dedupe.dedupe_events(df).collect()]
        assert len(got) == len(set(got)), seed
        assert set(got) == _expected(rows), seed


def test_copies_at_zero_four_and_eight_hours_keep_first_and_third(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [("e", "m", i + 1, start + dt.timedelta(hours=h)) for i, h in enumerate([0, 4, 8])]
    df = spark.createDataFrame(rows, "event_id string, match_id string, seq long, ingest_ts timestamp")
    assert sorted(r["seq"] for r in dedupe.dedupe_events(df).collect()) == [1, 3]
