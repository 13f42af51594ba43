"""Alerts for subjects on which negative messages surge, kept right as a message log streams in.

A subject surges at a message if the messages of the last hours hold enough negative ones.
Messages arrive late and twice, so an alert can appear, change or vanish afterwards.  The
stream therefore writes changes to alerts, each exactly once, and :func:`current_alerts`
gives the alerts that stand.

State is kept for each subject and stretch of time as long as the window.  A busy subject is
thus spread over many keys, and a late message touches three stretches, not the whole past.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from moodflow.operators.scoring import Scorer
from moodflow.plans.jobs import score_messages

#: Windows of 72 hours with five negative messages or more, which are at least half of all.
WINDOW_HOURS, MIN_NEGATIVE, MIN_SHARE = 72, 5, 0.5

CHANGES = "subject string, seq long, published_at timestamp, n_messages long, n_negative long, version long, raised boolean"

_CHANGE = "subject string, seq long, at long, n_messages long, n_negative long, version long, raised boolean"
_STATE = "messages binary, alerts binary, version long"
_MESSAGE = np.dtype([("at", "i8"), ("seq", "i8"), ("negative", "?")])
_ALERT = np.dtype([("seq", "i8"), ("at", "i8"), ("n_messages", "i8"), ("n_negative", "i8")])


def surge_starts(messages: np.ndarray, window: int, min_negative: int, min_share: float) -> np.ndarray:
    """The messages at which a surge starts.  ``messages`` are of one subject, by time, then ``seq``."""
    at, negative = messages["at"], np.concatenate([[0], np.cumsum(messages["negative"])])
    first, end = np.searchsorted(at, at - window, side="right"), np.arange(1, len(at) + 1)
    n, n_negative = end - first, negative[end] - negative[first]
    surges = (n_negative >= min_negative) & (n_negative / n >= min_share)
    starts = np.flatnonzero(surges & ~np.concatenate([[False], surges[:-1]]))
    found = np.zeros(len(starts), _ALERT)
    for name, values in (("seq", messages["seq"]), ("at", at), ("n_messages", n), ("n_negative", n_negative)):
        found[name] = values[starts]
    return found


def _update(window: int, min_negative: int, min_share: float, forget: bool) -> Callable:
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        subject, stretch = key
        held, told, version = state.get if state.exists else (b"", b"", 0)
        parts = [np.frombuffer(held, _MESSAGE)]
        for rows in batches:
            part = np.zeros(len(rows), _MESSAGE)
            for name in _MESSAGE.names:
                part[name] = rows[name]
            parts.append(part)
        # Sorted, so that of several copies of a message the same one stays in any order of arrival.
        messages = np.sort(np.concatenate(parts), order=("seq", "at", "negative"))
        messages = np.sort(messages[np.unique(messages["seq"], return_index=True)[1]], order=("at", "seq"))
        alerts = surge_starts(messages, window, min_negative, min_share)
        alerts, told = alerts[alerts["at"] // window == stretch], np.frombuffer(told, _ALERT)
        new, gone = alerts[~np.isin(alerts, told)], told[~np.isin(told["seq"], alerts["seq"])]
        state.update((messages.tobytes(), alerts.tobytes(), version + 1))
        if forget:
            state.setTimeoutTimestamp((int(stretch) + 1) * window // 1000)
        if len(new) or len(gone):
            changes = pd.DataFrame(np.concatenate([new, gone]))
            changes.insert(0, "subject", subject)
            yield changes.assign(version=version + 1, raised=np.arange(len(changes)) < len(new))

    return update


def surge_changes(
    log: DataFrame,
    window_hours: int = WINDOW_HOURS,
    min_negative: int = MIN_NEGATIVE,
    min_share: float = MIN_SHARE,
    longest_delay: str | None = None,
    scorer: "Scorer | str" = "lexicon",
) -> DataFrame:
    """The changes to alerts that the messages of the stream ``log`` cause, with the columns ``CHANGES``.

    A window holds a message and those of its subject published less than ``window_hours``
    earlier, each ``seq`` once.  An alert is a message whose window has ``min_negative``
    negative messages (two at least) that are ``min_share`` of the window, unless the same
    holds for the subject's message before it.  Messages without ``seq`` or time of
    publication take no part; those without a subject form one of their own.

    All messages are kept in the state unless ``longest_delay`` (such as ``'7 days'``) is
    set: messages published earlier than that before the newest one are then ignored, and
    stretches that no message can reach any more are forgotten.
    """
    if min_negative < 2:
        raise ValueError("a surge takes two negative messages at least")
    window = window_hours * 3_600_000_000
    if longest_delay is not None:
        log = log.withWatermark("published_at", longest_delay)
    labelled = score_messages(log, subject=None, scorer=scorer, keep=("seq", "subject", "published_at"))
    rows = labelled.where("seq is not null and published_at is not null").select(
        "subject", "seq", "published_at", F.unix_micros("published_at").alias("at"), (F.col("sentiment") == "NEGATIVE").alias("negative")
    )
    # A window reaches into the stretch before, and so does the window of the message before it.
    own = ((F.col("at") - F.pmod("at", F.lit(window))) / window).cast("long")
    rows = rows.withColumn("stretch", F.explode(F.sequence(own, own + 2)))
    timeout = GroupStateTimeout.NoTimeout if longest_delay is None else GroupStateTimeout.EventTimeTimeout
    update = _update(window, min_negative, min_share, longest_delay is not None)
    changes = rows.groupBy("subject", "stretch").applyInPandasWithState(update, _CHANGE, _STATE, "append", timeout)
    return changes.select("subject", "seq", F.timestamp_micros("at").alias("published_at"), "n_messages", "n_negative", "version", "raised")


def start_surge_alerts(log: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None, **surge) -> StreamingQuery:
    """Writes the changes to alerts (see :func:`surge_changes`) to Parquet files, each exactly once.

    State and progress are kept in ``checkpoint``; a restart goes on from there."""
    writer = surge_changes(log, **surge).writeStream.format("parquet").outputMode("append")
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start(changes_path)


def current_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that stand after all ``changes``: the newest version of each, unless withdrawn."""
    newest = changes.groupBy("subject", "seq", "published_at").agg(F.max(F.struct("version", "raised", "n_messages", "n_negative")).alias("last"))
    return newest.where("last.raised").select("subject", "seq", "published_at", "last.n_messages", "last.n_negative")
