"""Price-move alerts: the same alerts however the stream is cut, stopped or replayed."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pregao.sources.warehouse import Warehouse
from pregao.streaming import move_alerts, start_move_alerts
from tests.rows import bar, bars

MONDAY = dt.date(2024, 3, 4)
AS_OF = dt.date(2024, 12, 31)


def at(day: int, hour: int = 18) -> dt.datetime:
    return dt.datetime.combine(MONDAY + dt.timedelta(days=day), dt.time(hour), dt.timezone.utc)


def streamed(spark, folder, batches) -> list[tuple]:
    """Alerts after every batch landed and was read by a run of its own."""
    for i, rows in enumerate(batches):
        bars(spark, rows).coalesce(1).write.parquet(f"{folder}/landing/{i:03d}")
        start_move_alerts(spark, f"{folder}/landing", f"{folder}/wh", f"{folder}/checkpoint", AS_OF).awaitTermination()
    found = move_alerts(Warehouse(spark, f"{folder}/wh"))
    return sorted((r.ticker, r.date, r.previous_date, r.previous_close, r.close_price) for r in found.collect())


def expected(rows) -> list[tuple]:
    """The same alerts by comparing every bar with every other."""
    first = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        first.setdefault((r[3], r[4]), (r[2], Decimal(str(r[8])).quantize(Decimal("0.0001"))))
    out = []
    for (ticker, day), (arrived, close) in first.items():
        known = [(d, c) for (t, d), (a, c) in first.items() if t == ticker and d < day and a <= arrived]
        if known and (arrived.date() - day).days <= 5:
            before, previous = max(known)
            if abs(close - previous) * 20 >= previous:
                out.append((ticker, day, before, previous, close))
    return sorted(out)


def test_alerts_do_not_depend_on_the_cut(spark, tmp_path):
    rnd, rows, fetch = random.Random(7), [], 0
    for day in range(9):
        for ticker in ("AAAA3.SA", "BBBB4.SA"):
            fetch += 1
            # Each response repeats some days; a day may be skipped and come late.
            for line, back in enumerate(sorted(rnd.sample(range(8), 3))):
                date = MONDAY + dt.timedelta(days=day - back)
                rows.append(bar(fetch, line, ticker, date, rnd.choice([10.0, 10.49, 10.5, 9.5, 9.51]), fetched=at(day)))
    want = expected(rows)
    assert len(want) > 3
    assert streamed(spark, tmp_path / "whole", [rows]) == want
    # Cut within an instant, and the second part landed twice.
    parts = [rows[:16], rows[16:33], rows[16:33], rows[33:]]
    assert parts[0][-1][2] == parts[1][0][2]
    assert streamed(spark, tmp_path / "cut", parts) == want


def test_previous_close_of_the_same_instant_and_far_back(spark, tmp_path):
    friday, months_ago = MONDAY - dt.timedelta(days=3), MONDAY - dt.timedelta(days=200)
    batches = [[bar(1, 0, "AAAA3.SA", months_ago, 20.0, fetched=at(0, 8))],
               [bar(2, 0, "AAAA3.SA", MONDAY, 10.0, fetched=at(0))],  # compared with the old bar at first
               [bar(3, 0, "AAAA3.SA", friday, 10.1, fetched=at(0))],  # same instant: the move is small after all
               [bar(4, 0, "AAAA3.SA", MONDAY - dt.timedelta(days=1), 5.0, fetched=at(1))]]  # too late to count for Monday
    got = streamed(spark, tmp_path, batches)
    assert [r[:3] for r in got] == [("AAAA3.SA", friday, months_ago), ("AAAA3.SA", MONDAY - dt.timedelta(days=1), friday)]
    assert got == expected([r for b in batches for r in b])
