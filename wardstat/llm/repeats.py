"""Passages that repeat themselves: runs of words with a period, and texts with each run cut to one turn.

Text that a crawler or a model got stuck on says the same words over and over. A
run is a longest stretch of words in which every word equals the one a fixed
number of words (the period) before it, over several turns of the period.

A word that is part of a run occurs in it at least once per turn. So words that
occur less often than that within a segment can't belong to a run there: they
split it, and the pieces are counted anew until nothing splits any more. Ordinary
text falls apart at once. What survives is scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import in_small_batches

#: A run takes at least this many turns of its period, and this many words.
TURNS, SHORTEST = 4, 6
#: Places compared at once while looking for lags.
PLACES = 1 << 20


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _Cover:
    """Stretches found so far; tells which others lie inside one of them."""

    def __init__(self) -> None:
        self.starts = self.ends = np.zeros(0, np.int64)

    def add(self, starts: np.ndarray, ends: np.ndarray) -> None:
        starts, ends = np.append(self.starts, starts), np.append(self.ends, ends)
        order = np.argsort(starts, kind="stable")
        self.starts, self.ends = starts[order], np.maximum.accumulate(ends[order])

    def holds(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(len(starts), bool)
        before = np.searchsorted(self.starts, starts, "right") - 1
        return (before >= 0) & (self.ends[before] >= ends)


def surviving_segments(words: np.ndarray, turns: int = TURNS, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """(start, end) of the segments in which every word occurs at least `turns` times."""
    open_segments, stable = [(0, len(words))], []
    while open_segments:
        start, end = open_segments.pop()
        if end - start < shortest:
            continue
        _, which, times = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(times[which] < turns)
        if not len(rare):
            stable.append((start, end))
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        for i in np.flatnonzero(np.diff(edges) > shortest).tolist():
            open_segments.append((start + int(edges[i]) + 1, start + int(edges[i + 1])))
    return stable


def _likely_lags(words: np.ndarray, turns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ascending lags with places from which the same word recurs `turns` times at that lag.

    A run with period q covers `turns` multiples of q in a row, so only those places
    are compared: n / q of them for lag q, not n.
    """
    last, lag = len(words) - 1, 1
    while lag <= len(words) // turns:
        lags = np.arange(lag, min(lag + max(1, PLACES // (last // lag + 1)), len(words) // turns + 1))
        places = last // lags - turns + 2
        each = np.repeat(lags, places)
        at = (np.arange(len(each)) - np.repeat(np.cumsum(places) - places, places)) * each
        for turn in range(1, turns):
            same = words[at] == words[at + turn * each]
            at, each = at[same], each[same]
        yield each, at
        lag = int(lags[-1]) + 1


def scan_lags(words: np.ndarray, turns: int = TURNS, shortest: int = SHORTEST) -> list[Run]:
    """All runs of a segment. Lags ascend, so a stretch inside an earlier run has a smaller period and is none of its own."""
    runs, cover = [], _Cover()
    for lags, at in _likely_lags(words, turns):
        new = ~cover.holds(at, at + (turns - 1) * lags + 1)
        lags, at = lags[new], at[new]
        firsts = np.flatnonzero(np.diff(lags, prepend=0))
        for i, j in zip(firsts.tolist(), [*firsts[1:].tolist(), len(lags)]):
            lag = int(lags[i])
            if cover.holds(at[i:j], at[i:j] + (turns - 1) * lag + 1).all():
                continue
            same = np.zeros(len(words) - lag + 2, np.int8)
            same[1:-1] = words[lag:] == words[:-lag]
            turns_at = np.flatnonzero(np.diff(same))
            starts, ends = turns_at[::2], turns_at[1::2] + lag
            keep = (ends - starts >= max(shortest, turns * lag)) & ~cover.holds(starts, ends)
            runs += [Run(s, e - s, lag) for s, e in zip(starts[keep].tolist(), ends[keep].tolist())]
            cover.add(starts[keep], ends[keep])
    return runs


def find_runs(words: list[bytes], turns: int = TURNS, shortest: int = SHORTEST) -> list[Run]:
    """Every run among `words`, by start, then period."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = []
    for start, end in surviving_segments(ids, turns, shortest):
        found += [r._replace(start=r.start + start) for r in scan_lags(ids[start:end], turns, shortest)]
    return sorted(found, key=lambda r: (r.start, r.period))


def cut_runs(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that are left when each run keeps only its first turn."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        depth[run.start + run.period] += 1
        depth[run.start + run.length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def repeated_runs(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", turns: int = TURNS, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, runs, collapsed) of every row: its runs as (start, length, period) in words, and the words kept, joined by blanks.

    Words are split at ASCII white space and compared as they are. Null, empty and
    blank texts have no runs and collapse to an empty text. Repeated rows and null
    ids each keep their row; an empty table gives none. Other columns are ignored.
    """
    run = pa.struct([(name, pa.int64()) for name in Run._fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            runs, collapsed = [], []
            for value in batch.column(1):
                words = (value.as_py() or b"").split()
                found = find_runs(words, turns, shortest)
                runs.append([r._asdict() for r in found])
                collapsed.append(b" ".join(cut_runs(words, found)))
            columns = [batch.column(0), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
