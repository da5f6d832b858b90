"""Aggregating with a caller's own summary: built per task, merged after the shuffle."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import Protocol, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_code_with_tasks

PARTS = 64  # tasks that share the partial summaries of one key


class Summary(Protocol):
    """What ``summarise`` needs of a summary. A new one, made without arguments, is empty."""

    def add(self, values: np.ndarray) -> None: ...

    def merge(self, other: Self) -> None: ...

    def result(self) -> tuple: ...


def summarise(rows: DataFrame, key: str, value: str, summary: type[Summary], result: str) -> DataFrame:
    """One row per ``key`` with the result of its ``summary`` over ``value``.

    Each task adds its rows to a summary per key, and only these are shuffled, so a
    key with very many rows costs a few summaries per task. They are merged in two
    steps, by up to 64 tasks per key and then by one. ``summary`` is a class whose
    attributes can be pickled; ``result`` is the schema of what it returns. The merged
    result may depend on how the rows were split, as far as the summary allows.
    A key may be null.
    """
    ship_code_with_tasks()
    key_type = rows.schema[key].dataType
    partial = T.StructType([T.StructField("key", key_type), T.StructField("summary", T.BinaryType())])

    def pack(made: Summary) -> bytes:
        return pickle.dumps(vars(made))

    def unpack(packed: bytes) -> Summary:
        made = summary()
        vars(made).update(pickle.loads(packed))
        return made

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for batch in batches:
            for k, values in batch.groupby("key", dropna=False, sort=False)["value"]:
                held.setdefault(None if pd.isna(k) else k, summary()).add(values.to_numpy())
        yield pd.DataFrame({"key": pd.Series(list(held), dtype=object), "summary": [pack(s) for s in held.values()]})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, Summary]]:
        """The merged summary of each key; the rows come sorted by key."""
        current, total = None, None
        for batch in batches:
            for k, packed in zip(batch["key"].tolist(), batch["summary"].tolist(), strict=True):
                k, part = None if pd.isna(k) else k, unpack(packed)
                if total is not None and k == current:
                    total.merge(part)
                    continue
                if total is not None:
                    yield current, total
                current, total = k, part
        if total is not None:
            yield current, total

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for k, total in merged(batches):
            yield pd.DataFrame({"key": pd.Series([k], dtype=object), "summary": [pack(total)]})

    fields = T.StructType.fromDDL(result)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for k, total in merged(batches):
            rows.append((k, *total.result()))
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=[key, *fields.names])
                rows = []
        yield pd.DataFrame(rows, columns=[key, *fields.names])

    parts = rows.select(F.col(key).alias("key"), F.col(value).alias("value")).mapInPandas(build, partial)
    salted = parts.withColumn("salt", F.pmod(F.xxhash64("summary"), F.lit(PARTS)))
    fewer = salted.repartition("key", "salt").sortWithinPartitions("key").drop("salt").mapInPandas(combine, partial)
    return fewer.repartition("key").sortWithinPartitions("key").mapInPandas(finish, T.StructType([T.StructField(key, key_type), *fields]))


class QuantileSummary:
    """Quantiles of any number of values, within a fixed error of rank.

    Values wait in levels; one of level h stands for 2 ** h values. A full level is
    sorted, and every second value moves up. That shifts the rank of any value by at
    most 2 ** h, and happens at most n / (size * 2 ** h) times, however summaries are
    merged. With n values the error is thus below log2(n / size) / size of n, which is
    under 0.5% up to 2 ** 53 values. Up to ``size`` values the result is exact.
    """

    size = 8192
    quantiles: tuple[float, ...] = (0.05, 0.5, 0.95)

    def __init__(self) -> None:
        self.n = 0
        self.levels: list[np.ndarray] = [np.empty(0)]

    def add(self, values: np.ndarray) -> None:
        self.n += len(values)
        self.levels[0] = np.concatenate([self.levels[0], values])
        self._shrink()

    def merge(self, other: QuantileSummary) -> None:
        self.n += other.n
        for h, values in enumerate(other.levels):
            if h == len(self.levels):
                self.levels.append(np.empty(0))
            self.levels[h] = np.concatenate([self.levels[h], values])
        self._shrink()

    def _shrink(self) -> None:
        h = 0
        while h < len(self.levels):
            values = self.levels[h]
            if len(values) > self.size:
                even = len(values) // 2 * 2
                ordered = np.sort(values[:even])
                if h + 1 == len(self.levels):
                    self.levels.append(np.empty(0))
                self.levels[h + 1] = np.concatenate([self.levels[h + 1], ordered[(self.n + h) % 2:: 2]])
                self.levels[h] = values[even:]
            h += 1

    def result(self) -> tuple:
        """Number of values, then for each quantile q the first value whose rank reaches q * n."""
        values = np.concatenate(self.levels)
        weights = np.repeat(2.0 ** np.arange(len(self.levels)), [len(v) for v in self.levels])
        order = np.argsort(values, kind="stable")
        reached = np.cumsum(weights[order])
        at = np.searchsorted(reached, np.array(self.quantiles) * reached[-1] - 1e-9 * reached[-1])
        return (self.n, *values[order][np.minimum(at, len(values) - 1)].tolist())
