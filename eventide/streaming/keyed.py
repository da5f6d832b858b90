"""A caller's own functions over keyed streams, with state and event-time timers.

``map_in_order`` hands each key's arriving rows, in order, to a function that
keeps a value per key. ``spell_changes`` watches when a caller's condition holds
for a key long enough, and reports it as soon as event time says so. Both run
in Spark's stateful operator, so state lives in its state store, and only the
keys of a batch are read and written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.session import apply_streaming_defaults, ship_code_with_tasks
from eventide.streaming.runner import OrderError

Rule = Callable[[tuple, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]]
Condition = Callable[[pd.DataFrame], np.ndarray]


class _InOrder(StatefulProcessor):
    """Sorts a key's rows of one batch and passes them on with the key's value."""

    def __init__(self, order: str, rule: Rule, value: str):
        self.order, self.rule = order, rule
        self.schema = T.StructType.fromDDL(f"_last BIGINT, {value}")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("value", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, ignore_index=True)
        places = batch[self.order]
        last, *value = self.state.get() if self.state.exists() else [None]
        if places.duplicated().any() or last is not None and places.iloc[0] <= last:
            raise OrderError(f"{self.order} does not rise for key {key}: {places.iloc[0]} to {places.iloc[-1]} after {last}")
        out, value = self.rule(key, batch, tuple(value) if last is not None else None)
        self.state.update((int(places.iloc[-1]), *value))
        yield out

    def close(self) -> None:
        pass


def map_in_order(stream: DataFrame, key: str, order: str, rule: Rule, value: str, output: str) -> DataFrame:
    """Apply ``rule`` to each key's arriving rows, in ``order``, with a value kept per key.

    ``rule(key, rows, value)`` gets the key as a tuple, its rows of one micro-batch as a
    pandas DataFrame, and the value that it returned for the key before (None the
    first time). It returns rows of the schema ``output`` and the new value, a tuple of
    the schema ``value``. The order must be unique and rise from batch to batch per
    key; otherwise the job fails with an OrderError.

    A key's rows of one micro-batch are sorted in memory, so the size of a batch
    (files or offsets per trigger) bounds what a task holds.
    """
    ship_code_with_tasks()
    apply_streaming_defaults(stream.sparkSession)
    return stream.groupBy(key).transformWithStateInPandas(_InOrder(order, rule, value), output, "Append", "None")


# Event times beyond this many seconds can't be timestamps. The clock stops there.
LAST_SECOND = 9_000_000_000_000
_RUN = np.dtype([("slice", "<i8"), ("ts", "<i8"), ("holds", "?")])
_ROW = np.dtype([("ts", "<i8"), ("place", "<i8"), ("holds", "?")])


def spells(runs: np.ndarray) -> tuple[list[tuple[int, int]], int | None]:
    """Closed spells (since, cleared) of a key, and since when the condition holds now, if it does."""
    if not len(runs):
        return [], None
    turns = runs[np.append(True, runs["holds"][1:] != runs["holds"][:-1])]
    since = np.flatnonzero(turns["holds"])
    closed = since[since + 1 < len(turns)]
    open_since = int(turns["ts"][-1]) if turns["holds"][-1] else None
    return list(zip(turns["ts"][closed].tolist(), turns["ts"][closed + 1].tolist(), strict=True)), open_since


class _Spells(StatefulProcessor):
    """Keeps when the condition held, per key and slice of time, so that a late row touches one slice."""

    def __init__(self, condition: Condition, duration: int, order: str, slice_seconds: int):
        self.condition, self.duration, self.order, self.slice = condition, duration, order, slice_seconds
        self.schemas = [T.StructType.fromDDL(s) for s in ("slice BIGINT", "rows BINARY", "runs BINARY, raised BIGINT")]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.slices = handle.getMapState("slices", self.schemas[0], self.schemas[1])
        # runs: the first row of every stretch of equal answers, cut at slices; raised: the open spell that is reported.
        self.summary = handle.getValueState("summary", self.schemas[2])

    def _known(self) -> tuple[np.ndarray, int | None]:
        runs, raised = self.summary.get() if self.summary.exists() else (b"", None)
        return np.frombuffer(bytes(runs), _RUN), raised

    def _long(self, closed: list[tuple[int, int]]) -> set[tuple[int, int | None]]:
        return {(since, cleared) for since, cleared in closed if cleared - since >= self.duration}

    def _changes(self, key, before: set, after: set) -> pd.DataFrame:
        rows = [(*key, *spell, add) for add, some in ((False, before - after), (True, after - before)) for spell in sorted(some, key=str)]
        out = pd.DataFrame(rows, columns=["key", "since", "cleared", "is_add"])
        return out.astype({"since": "int64", "cleared": "Int64", "is_add": "bool"})

    def _report(self, key, runs: np.ndarray, before: set, watermark: int) -> pd.DataFrame:
        closed, since = spells(runs)
        after, raised = self._long(closed), None
        if since is not None:
            due = 1000 * (since + self.duration)
            if watermark >= due:
                after.add((since, None))
                raised = since
            else:
                self.handle.registerTimer(due - 1)
        self.summary.update((runs.tobytes(), raised))
        return self._changes(key, before, after)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = []
        for batch in rows:
            part = np.empty(len(batch), _ROW)
            part["ts"], part["place"], part["holds"] = batch["ts"], batch[self.order], self.condition(batch)
            new.append(part)
        new = np.concatenate(new)
        old, raised = self._known()
        before = self._long(spells(old)[0]) | ({(raised, None)} if raised is not None else set())
        where, runs = new["ts"] // self.slice, [old]
        touched = np.unique(where)
        for number in touched.tolist():
            held = self.slices.getValue((number,)) if self.slices.containsKey((number,)) else (b"",)
            rows_here = np.sort(np.concatenate([np.frombuffer(bytes(held[0]), _ROW), new[where == number]]), order=["ts", "place"])
            self.slices.updateValue((number,), (rows_here.tobytes(),))
            turns = rows_here[np.append(True, rows_here["holds"][1:] != rows_here["holds"][:-1])]
            run = np.empty(len(turns), _RUN)
            run["slice"], run["ts"], run["holds"] = number, turns["ts"], turns["holds"]
            runs.append(run)
        runs[0] = old[~np.isin(old["slice"], touched)]
        merged = np.concatenate(runs)
        # Within a slice the runs are in order already, also where several begin in the same second.
        yield self._report(key, merged[np.argsort(merged["slice"], kind="stable")], before, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        runs, raised = self._known()
        closed, since = spells(runs)
        if since is not None and raised is None and timerValues.getCurrentWatermarkInMs() >= 1000 * (since + self.duration):
            self.summary.update((runs.tobytes(), since))
            yield self._changes(key, set(), {(since, None)})

    def close(self) -> None:
        pass


def spell_changes(stream: DataFrame, key: str, order: str, condition: Condition, duration: int, slice_seconds: int = 6 * 3600) -> DataFrame:
    """Changelog of the spells in which ``condition`` holds for a key for at least ``duration`` seconds.

    ``stream`` needs ``key`` (a string), ``order`` (whole numbers) and the event time ``ts`` in epoch
    seconds after 1970. ``condition`` gets rows of a key as a pandas DataFrame and tells for
    each whether it holds. In order of ``ts`` and ``order``, a spell is a maximal run of rows for
    which it does. It begins with its first row and is cleared by the key's next row.

    An open spell is reported once event time, the largest ``ts`` of any key, has moved
    ``duration`` past its beginning, even if its key sends nothing more. Late rows count
    at their own time, however late they are, and correct earlier reports.

    Returns ``key``, ``since``, ``cleared`` (null while open) and ``is_add``: true for a spell that
    is new, false for an earlier row that no longer holds.
    """
    ship_code_with_tasks()
    apply_streaming_defaults(stream.sparkSession)
    seconds = F.greatest(F.lit(0), F.least(F.col("ts"), F.lit(LAST_SECOND)))
    clocked = stream.withColumn("_clock", F.timestamp_seconds(seconds)).withWatermark("_clock", "0 seconds")
    # Without the clock column, Spark has nothing to call a row late by, and keeps late rows.
    return clocked.drop("_clock").groupBy(key).transformWithStateInPandas(
        _Spells(condition, duration, order, slice_seconds), "key STRING, since BIGINT, cleared BIGINT, is_add BOOLEAN", "Append", "EventTime")


def net_changes(changes: DataFrame) -> DataFrame:
    """What a changelog with ``is_add`` leaves: the rows added more often than retracted."""
    columns = [c for c in changes.columns if c != "is_add"]
    balance = F.sum(F.when(F.col("is_add"), 1).otherwise(-1))
    return changes.groupBy(*columns).agg(balance.alias("_n")).where("_n > 0").select(*columns)
