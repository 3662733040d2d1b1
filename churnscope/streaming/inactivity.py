"""Alerts for users who have fallen silent, from one stateful streaming query.

A user's state holds the first and the last event time of each stretch of the log as long as the
silence that matters: no silence can begin or end anywhere else. A timer goes off when a silence
has lasted, measured by the latest event time seen in the whole stream. Late rows change the state
like any other, which may withdraw, move or add alerts. Only changes are written.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from churnscope.config import DEFAULT_RULE, ChurnRule
from churnscope.operators.cleaning import clean_events
from churnscope.operators.labeling import is_churn_event
from churnscope.operators.lifecycle import DAY_MS
from churnscope.session import STREAMING_CONF
from churnscope.streaming.common import changelog_writer, compact_changelog, read_latest, start

ALERT_KEYS = ["user_id", "silent_since_ms"]
CHANGES_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("silent_since_ms", T.LongType()), T.StructField("alert_ms", T.LongType()),
    T.StructField("returned_ms", T.LongType()), T.StructField("withdrawn", T.BooleanType()),
])


def edges(times: Iterable[int], silence: int) -> list[int]:
    """The first and last time of each stretch of length ``silence``, in order: all that silences can begin or end with."""
    stretches: dict[int, tuple[int, int]] = {}
    for t in times:
        low, high = stretches.get(t // silence, (t, t))
        stretches[t // silence] = min(low, t), max(high, t)
    return sorted({t for pair in stretches.values() for t in pair})


class SilenceAlerts(StatefulProcessor):
    """Keeps the alerts of each user right and hands on what changes."""

    def __init__(self, silence: int) -> None:
        self.silence = silence

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("user", "times array<bigint>, cancel_ms bigint, silent boolean")

    def alerts(self, times: list[int], cancel_ms: int | None, silent: bool) -> dict[int, int | None]:
        """Start and end of each silence before the cancellation; ``silent`` says whether one has lasted since the last time."""
        found: dict[int, int | None] = {a: b for a, b in pairwise(times) if b - a >= self.silence}
        if silent:
            found[times[-1]] = None
        return {a: b for a, b in found.items() if cancel_ms is None or a < cancel_ms}

    def move(self, user: str, before: tuple, after: tuple) -> Iterator[Row]:
        """Store a user's new state and return the alerts that it changes."""
        self.state.update(after)
        old, new = self.alerts(*before), self.alerts(*after)
        for since in sorted(old.keys() | new.keys()):
            if since not in new or since not in old or new[since] != old[since]:
                yield Row(user_id=user, silent_since_ms=since, alert_ms=since + self.silence, returned_ms=new.get(since), withdrawn=since not in new)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.state.get() or ([], None, False)
        times, cancels = list(before[0]), [before[1]]
        for row in rows:
            times += [row.first_ms, row.last_ms]
            cancels.append(row.cancel_ms)
        times = edges(times, self.silence)
        silent = times[-1] + self.silence <= timerValues.getCurrentWatermarkInMs()
        if before[0] and before[0][-1] != times[-1] and not before[2]:
            self.handle.deleteTimer(before[0][-1] + self.silence)
        if not silent:
            self.handle.registerTimer(times[-1] + self.silence)
        yield from self.move(key[0], before, (times, min((c for c in cancels if c is not None), default=None), silent))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        before = self.state.get()
        if before and not before[2] and before[0][-1] + self.silence <= expiredTimerInfo.getExpiryTimeInMs():
            yield from self.move(key[0], before, (before[0], before[1], True))

    def close(self) -> None:
        pass


def activity_edges(events: DataFrame, silence: int) -> DataFrame:
    """(user_id, first_ms, last_ms, cancel_ms, clock) from (user_id, ts_ms, cancels): what silences depend on.

    Each task reduces the rows it reads, so a busy user sends few rows to the state. Each also sends the
    latest time it has seen as a row of its own, with only ``clock`` set.
    """
    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            cancel = frame["ts_ms"].where(frame["cancels"]).astype("Int64")
            grouped = frame.assign(cancel_ms=cancel).groupby(["user_id", frame["ts_ms"] // silence], sort=False)
            found = grouped.agg(first_ms=("ts_ms", "min"), last_ms=("ts_ms", "max"), cancel_ms=("cancel_ms", "min")).reset_index("user_id")
            yield found.astype({"first_ms": "Int64", "last_ms": "Int64"}).assign(clock=pd.NaT)
            yield pd.DataFrame({"user_id": [None], "first_ms": [None], "last_ms": [None], "cancel_ms": [None], "clock": pd.to_datetime([frame["ts_ms"].max()], unit="ms")})

    return events.mapInPandas(reduce, "user_id string, first_ms long, last_ms long, cancel_ms long, clock timestamp")


def start_inactivity_alerts(
    spark: SparkSession, stream: DataFrame, root: str, silence_days: int = 14, rule: ChurnRule = DEFAULT_RULE, **trigger
) -> StreamingQuery:
    """Start the alert query over a stream of raw log rows; its changes go to ``root/alerts``."""
    silence = silence_days * DAY_MS
    events = clean_events(stream).select("user_id", "ts_ms", is_churn_event(rule).alias("cancels"))
    # The clock is on rows of its own. Rows about users have none, so they never count as too late.
    timed = activity_edges(events, silence).withWatermark("clock", "0 seconds").where("clock is null")
    changes = timed.groupBy("user_id").transformWithState(SilenceAlerts(silence), CHANGES_SCHEMA, "Update", "EventTime")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, STREAMING_CONF[provider])  # timers need it; a query keeps what is set when it starts
    try:
        return start(changes, "inactivity_alerts", f"{root.rstrip('/')}/checkpoint", changelog_writer(f"{root.rstrip('/')}/alerts"), **trigger)
    finally:
        spark.conf.set(provider, before)


def read_inactivity_alerts(spark: SparkSession, root: str, batches_per_snapshot: int = 50) -> DataFrame:
    """The alerts that stand: one row per user and silent period."""
    log = f"{root.rstrip('/')}/alerts"
    compact_changelog(spark, log, ALERT_KEYS, CHANGES_SCHEMA, batches_per_snapshot)
    return read_latest(spark, log, ALERT_KEYS, CHANGES_SCHEMA).where("not withdrawn").drop("withdrawn")
