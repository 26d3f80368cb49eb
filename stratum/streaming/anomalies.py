"""Keep the run anomaly report current as process-log events arrive, in any order and however late.

Whether a start is reported depends on the next event of its process, so each
process keeps its events as keyed state.  The events lie in pages of bounded size,
sorted by id, and arriving events touch the pages they belong to.  Many are merged at
a time, since late ones are scattered: each page is then rewritten for all of them at
once.  Memory so stays bounded for a process that writes a third of the log.

The state returns only what changed: a start that is now reported, reported for
another reason, or no longer (``error`` NULL), since a late event can come between
a start and what followed it.  Changes carry a version that rises within a process.
:class:`ChangeSink` appends them, one partition per micro-batch, so that a batch
replayed after a failure overwrites its own changes.  The current report is the
latest version of each start.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators.monitor import NOT_FINISHED, RAN_OVER_HOUR, process_key
from ..sources import sinks

LOG_SCHEMA = "id long, name_pr string, status string, created_at timestamp_ntz"
BATCH_COL = "load_batch"
CHANGES = "id long, name_pr string, status string, created_at timestamp_ntz, error string, version long"
# Stated, since there are no files to infer it from until an anomaly is found.
STORED_CHANGES = f"{CHANGES}, {BATCH_COL} long"
EVENT = ["id", "name_pr", "status", "created_at", "error"]
PAGE = "ids array<long>, others binary"  # the other columns of EVENT, times in microseconds
MERGED_EVENTS = 8_000_000
HOUR = 3_600_000_000
#: Name of each process's first page, which takes events earlier than all known ones too.
BEFORE_ALL = -(1 << 63)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def errors_of(names: np.ndarray, times: np.ndarray, limit: int = HOUR) -> np.ndarray:
    """Why each event but the last is reported (or None), given the next one of its process."""
    kinds = {name: 1 if name.endswith("start") else 2 if name.endswith("end") else 0 for name in set(names)}
    kind = np.array([kinds[name] for name in names])
    starts, ends = kind == 1, kind == 2
    errors = np.full(len(names) - 1, None, dtype=object)
    errors[starts[:-1] & starts[1:]] = NOT_FINISHED
    errors[starts[:-1] & ends[1:] & (times[1:] > times[:-1] + limit)] = RAN_OVER_HOUR
    return errors


class ProcessEvents(StatefulProcessor):
    """The events of one process, in pages of at most ``page_events`` sorted by id."""

    def __init__(self, page_events: int = 8192, limit: int = HOUR):
        self.page_events, self.limit = page_events, limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.index = handle.getValueState("index", "firsts array<long>, version long")
        self.pages = handle.getMapState("pages", "first long", PAGE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        firsts, version = self.index.get() or ([], 0)
        firsts = list(firsts)
        for arrived in _gathered(rows):
            version += 1
            changed = self._merge(firsts, arrived)
            if changed:
                found = pd.DataFrame(changed, columns=EVENT)
                found["created_at"] = found["created_at"].astype("int64").astype("datetime64[us]")
                yield found.assign(version=version)
        self.index.update((firsts, version))

    def close(self) -> None:
        pass

    def _page(self, first: int) -> list[np.ndarray]:
        ids, others = self.pages.getValue((first,))
        return [np.array(ids, dtype=np.int64), *pickle.loads(others)]

    def _merge(self, firsts: list[int], arrived: pd.DataFrame | list[tuple]) -> list[tuple]:
        """Sort events into their pages, from the last page to the first, and return the starts whose error changed."""
        events = pd.DataFrame(arrived, columns=EVENT).drop_duplicates("id").sort_values("id")
        events = [events[name].to_numpy(dtype=kind) for name, kind in zip(EVENT, (np.int64, object, object, np.int64, object), strict=True)]
        if not firsts:
            firsts.append(BEFORE_ALL)
            self._store(firsts, 0, [column[:0] for column in events])
        page_of = np.maximum(np.searchsorted(np.array(firsts), events[0], side="right") - 1, 0)
        changed, after, following = [], None, None
        for at in np.unique(page_of)[::-1].tolist():
            if after != at + 1:  # a page's first event stays the same, except in the first page
                following = self._page(firsts[at + 1]) if at + 1 < len(firsts) else None
            page, (start, end) = self._page(firsts[at]), np.searchsorted(page_of, [at, at + 1])
            new = start + np.flatnonzero(~np.isin(events[0][start:end], page[0]))  # an event that arrives twice is one event
            page = [np.concatenate([old, column[new]]) for old, column in zip(page, events, strict=True)]
            order = np.argsort(page[0])
            page = [column[order] for column in page]
            names, times = (np.append(page[i], following[i][:1] if following else page[i][:0]) for i in (1, 3))
            errors = np.append(errors_of(names, times, self.limit), [] if following else [None])
            moved = errors != page[4]
            page[4] = errors
            changed += zip(*(column[moved].tolist() for column in page), strict=True)
            self._store(firsts, at, page)
            after, following = at, page
        return changed

    def _store(self, firsts: list[int], at: int, page: list[np.ndarray]) -> None:
        ids = page[0].tolist()
        size = self.page_events // 2 if len(ids) > self.page_events else max(1, len(ids))
        for start in range(0, max(1, len(ids)), size):
            part = [column[start : start + size] for column in page[1:]]
            self.pages.updateValue((ids[start] if start else firsts[at],), (ids[start : start + size], pickle.dumps(part)))
        firsts[at + 1 : at + 1] = ids[size::size]


def _gathered(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Arriving events as EVENT, some ``MERGED_EVENTS`` at a time."""
    words, waiting, size = {}, [], 0
    for arrived in rows:
        # Equal texts become one object, so that a waiting event takes little memory.
        texts = {name: [words.setdefault(word, word) for word in arrived[name]] for name in ("name_pr", "status")}
        times = arrived["created_at"].astype("datetime64[us]").astype("int64")
        waiting.append(pd.DataFrame({"id": arrived["id"], **texts, "created_at": times, "error": None}))
        size += len(arrived)
        if size >= MERGED_EVENTS:
            yield pd.concat(waiting)
            waiting, size = [], 0
    if waiting:
        yield pd.concat(waiting)


class ChangeSink:
    """``foreachBatch`` handler that stores a micro-batch's changes in a partition of its own."""

    def __init__(self, changes: str):
        self.changes = changes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sinks.put_part(batch, self.changes, BATCH_COL, batch_id)


def start(spark: SparkSession, source_dir: str, changes: str, checkpoint: str, available_now: bool = False,
          every: str = "1 minute", files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream; a query started again on the same ``checkpoint`` goes on where it stopped.

    Sets the session's state store to RocksDB, which keyed state needs.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    log = reader.parquet(source_dir).withColumn("process", process_key())
    found = log.groupBy("process").transformWithStateInPandas(
        ProcessEvents(), CHANGES, outputMode="Update", timeMode="None")
    writer = found.writeStream.foreachBatch(ChangeSink(changes)).outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def current_report(spark: SparkSession, changes: str) -> DataFrame:
    """The starts reported now: the latest change of each, unless that withdrew it."""
    columns = ["name_pr", "status", "created_at", "error"]
    latest = F.max_by(F.struct(*columns), "version").alias("latest")
    found = spark.read.schema(STORED_CHANGES).parquet(changes).groupBy("id").agg(latest).select("id", "latest.*")
    return found.where("error IS NOT NULL").withColumn("created_at", F.col("created_at").cast("timestamp"))


def write_report(spark: SparkSession, changes: str, target: str) -> None:
    """Replace the anomaly table that others read with the current report."""
    sinks.refresh(current_report(spark, changes), target)
