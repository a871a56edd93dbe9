"""Streaming state: the sample before each new one of its cell, without reading stored history.

Each cell keeps its recent samples in one entry per hour, so a trigger reads and
writes only the hours that its rows fall into, and the last one before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, StructType

from ..functions.validation import MAX_AGE_SECONDS, MAX_FUTURE_SECONDS

# The oldest sample that can still arrive, measured from the newest one of its cell.
KEEP_SECONDS = MAX_AGE_SECONDS + MAX_FUTURE_SECONDS
_HOUR = 3_600_000_000
_SAMPLE = np.dtype([("at", "<i8"), ("latency", "<f8"), ("throughput", "<f8")])


class PreviousSample(StatefulProcessor):
    """Passes on each sample once, with latency and throughput of the latest earlier one that has arrived."""

    def __init__(self, columns: list[str], keep_s: int = KEEP_SECONDS):
        self.columns = columns
        self.keep = keep_s * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getMapState("hours", "hour bigint", "samples binary")

    def _samples(self, hour: int) -> np.ndarray:
        found = self.hours.getValue((hour,))
        return np.frombuffer(found[0] if found else b"", dtype=_SAMPLE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows).sort_values("event_ts", kind="stable").drop_duplicates("event_ts").reset_index(drop=True)
        at = new["event_ts"].to_numpy().astype("datetime64[us]").astype(np.int64)
        fresh = np.empty(len(new), dtype=_SAMPLE)
        for name, values in (("at", at), ("latency", new["latency_ms"]), ("throughput", new["throughput_mbps"])):
            fresh[name] = values
        previous, added = np.empty_like(fresh), np.ones(len(new), dtype=bool)
        stored = {hour for hour, in self.hours.keys()}
        held, changed = set(stored), {}
        hours, starts = np.unique(at // _HOUR, return_index=True)
        for hour, start, end in zip(hours.tolist(), starts, [*starts[1:], len(new)]):
            samples, rows_of = fresh[start:end], np.arange(start, end)
            if hour in held:
                old = self._samples(hour)
                added[start:end] = ~np.isin(samples["at"], old["at"])
                rows_of = rows_of[added[start:end]]
                if not len(rows_of):
                    continue
                samples = np.sort(np.concatenate([old, fresh[rows_of]]), order="at")
            earlier = max((h for h in held if h < hour), default=None)
            before = (np.array([(0, np.nan, np.nan)], dtype=_SAMPLE) if earlier is None
                      else changed[earlier][-1:] if earlier in changed else self._samples(earlier)[-1:])
            previous[rows_of] = np.concatenate([before, samples])[np.searchsorted(samples["at"], fresh["at"][rows_of])]
            held.add(hour)
            changed[hour] = samples
        if added.any():  # one frame for all hours: each one that is passed on costs far more than its rows
            part, previous = new.loc[added, self.columns], previous[added]
            yield part.assign(
                **{f"prev_{c}": pd.Series(previous[name], index=part.index).astype(object).where(~np.isnan(previous[name]), None)
                   for c, name in (("latency_ms", "latency"), ("throughput_mbps", "throughput"))})
        too_old = sorted(h for h in held if (h + 1) * _HOUR <= at[-1] - self.keep)
        gone = set(too_old[:-1])  # the last of them is what a sample after a long silence follows
        for hour in stored & gone:
            self.hours.removeKey((hour,))
        for hour in changed.keys() - gone:  # every call to the state is a message to another process
            self.hours.updateValue((hour,), (changed[hour].tobytes(),))


def with_previous(clean: DataFrame, keep_s: int = KEEP_SECONDS) -> DataFrame:
    """Add ``prev_latency_ms`` and ``prev_throughput_mbps`` to a stream of clean rows, NULL for a cell's first.

    A row that comes again is passed on only once.  Rows of a cell in one
    trigger are handled in one task, so bound the files of a trigger.  A row
    more than ``keep_s`` older than its cell's newest is later than the ingest
    accepts; it may find an older previous sample or none.
    """
    schema = StructType([*clean.schema.fields]).add("prev_latency_ms", DoubleType()).add("prev_throughput_mbps", DoubleType())
    return clean.groupBy("cell_id").transformWithStateInPandas(
        PreviousSample(clean.columns, keep_s), outputStructType=schema, outputMode="Append", timeMode="None")
