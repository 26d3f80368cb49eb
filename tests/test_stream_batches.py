"""Workbooks that arrive twice, and a process log that arrives in any order."""

import datetime as dt
import itertools
import random
import re

import pandas as pd

from stratum.streaming import anomalies, offers


def test_offers_batches(spark, tmp_path):
    at = dt.datetime(2026, 12, 1)
    lines = [["client_id", "begin_date", "end_date"], ["7", "01.02.2027", "05.02.2027"]]
    book = [("offers/a.xlsx", at, "s", i + 1, cells) for i, cells in enumerate(lines)]
    again = [(name, at + dt.timedelta(hours=1), sheet, row, cells) for name, _, sheet, row, cells in book]
    target, registry = str(tmp_path / "offers"), str(tmp_path / "files")
    sink = offers.OffersSink(target, registry, "2027-01-01")
    for number, rows in enumerate([[], book + again, again]):
        sink(spark.createDataFrame(rows, offers.SHEET_SCHEMA), number)
    assert [r.client_id for r in offers.loaded(spark, target).collect()] == [7]


EVENTS = "id long, name_pr string, status string, created_at timestamp_ntz"


def _expected(events):
    """The report by looking at each process's events in order."""
    found, by_process = {}, {}
    for event in sorted(events):
        by_process.setdefault(re.sub("(_start|_end)$", "", event[1]), []).append(event)
    for of_process in by_process.values():
        for event, following in itertools.pairwise(of_process):
            if event[1].endswith("start"):
                late = following[1].endswith("end") and following[3] - event[3] > dt.timedelta(hours=1)
                error = anomalies.NOT_FINISHED if following[1].endswith("start") else anomalies.RAN_OVER_HOUR if late else None
                found |= {event[0]: error} if error else {}
    return found


def _events(rng, n):
    names = ["a_start", "a_end", "a_start", "a_end", "b_start", "b_end", "b_end ", "manual", "restart"]  # made up for the test
    at = dt.datetime(2026, 12, 1)
    return [(i, rng.choice(names), "done", at + dt.timedelta(minutes=40 * i + rng.choice([0, 20]))) for i in range(n)]


class _Map(dict):
    def getValue(self, key):
        return self.get(key)

    def updateValue(self, key, value):
        self[key] = value


def test_pages_follow_any_arrival_order():
    for seed in range(150):
        rng = random.Random(seed)
        events = [event for event in _events(rng, rng.randrange(1, 90)) if event[1].startswith("a_")]
        arrived = rng.sample(events, len(events)) + events[:2]
        process, firsts, reported = anomalies.ProcessEvents(page_events=4), [], {}
        process.pages = _Map()
        for size in iter(lambda: rng.randrange(1, 12) if arrived else 0, 0):
            batch, arrived = arrived[:size], arrived[size:]
            micros = [(i, name, status, round(at.timestamp() * 1e6), None) for i, name, status, at in batch]
            changed = process._merge(firsts, sorted(micros))
            assert len({event[0] for event in changed}) == len(changed)
            reported |= {event[0]: event[4] for event in changed}
        assert {i: error for i, error in reported.items() if error} == _expected(events), seed
        assert all(len(page[0]) <= 4 for page in process.pages.values())


def test_anomaly_stream_corrects_itself_and_resumes(spark, tmp_path):
    source, changes, table = (str(tmp_path / name) for name in ("source", "changes", "report"))
    events = _events(random.Random(8), 400)
    random.Random(9).shuffle(events)
    seen = []
    for part in (events[:150], events[150:300], events[300:]):  # each run starts the query anew
        spark.createDataFrame(part, EVENTS).repartition(2).write.mode("append").parquet(source)
        seen += part
        anomalies.start(spark, source, changes, str(tmp_path / "checkpoint"), available_now=True, files_per_batch=1).awaitTermination()
        found = anomalies.current_report(spark, changes).collect()
        assert {r.id: r.error for r in found} == _expected(seen) and len(found) == len(_expected(seen))
    anomalies.write_report(spark, changes, table)
    assert spark.read.parquet(table).count() == len(found)
    withdrawn = spark.read.parquet(changes).where("error IS NULL").count()
    assert withdrawn > 0


class _Value:
    def get(self):
        return getattr(self, "value", None)

    def update(self, value):
        self.value = value


def test_scattered_late_events_rewrite_a_page_once():
    rng, written = random.Random(3), []
    events = [event for event in _events(rng, 3000) if event[1].startswith("a_")]
    late = set(rng.sample(range(len(events)), len(events) // 10))
    process, reported = anomalies.ProcessEvents(page_events=64), {}
    process.pages, process.index = _Map(), _Value()
    store = process.pages.updateValue
    process.pages.updateValue = lambda key, value: (written.append(key), store(key, value))
    for part in ([event for i, event in enumerate(events) if i not in late], rng.sample([events[i] for i in late], len(late))):
        written.clear()
        frames = [pd.DataFrame(part[i:i + 5], columns=["id", "name_pr", "status", "created_at"]) for i in range(0, len(part), 5)]
        for found in process.handleInputRows(("a",), iter(frames), None):
            reported |= dict(zip(found["id"], found["error"], strict=True))
        assert len(written) <= len(process.pages) + 1  # the first page is also made empty
    assert {i: error for i, error in reported.items() if isinstance(error, str)} == _expected(events)
