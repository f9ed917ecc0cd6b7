"""Whether new users buy within a week, while signups and purchases arrive as two streams.

Both streams are kept only as long as a partner may still come, and a signup is reported
once, when its time is over. Its purchases are then counted by two lookups in the sorted
purchases, so the work grows with the events and not with the pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerline.session import rocksdb_state
from ledgerline.streaming.events import arriving_events, event_files

HOUR = 3_600_000_000
# Times are microseconds. NULL ids travel as 0 and are marked in ``nulls``: 1 the event's, 2 the user's.
PURCHASE = ["user", "time"]
SIGNUP = ["user", "time", "event", "nulls"]
OUTPUT = f"{', '.join(f'{c} long' for c in SIGNUP)}, purchases long, first long"


def count_purchases(signups: np.ndarray, purchases: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
    """Per signup, the purchases of its user from its time to ``within`` later, and the time of the first (0: none).

    Both arrays begin with the columns user and time.
    """
    if not len(purchases):
        return np.zeros(len(signups), "int64"), np.zeros(len(signups), "int64")
    users, times = np.unique(np.concatenate([signups[:, 0], purchases[:, 0]])), np.unique(purchases[:, 1])
    # A user's place and a time's place in one number, which sorts by user, then by time.
    place = lambda user, time: np.searchsorted(users, user) * (len(times) + 1) + time
    bought = np.sort(place(purchases[:, 0], np.searchsorted(times, purchases[:, 1])))
    start = np.searchsorted(bought, place(signups[:, 0], np.searchsorted(times, signups[:, 1])))
    end = np.searchsorted(bought, place(signups[:, 0], np.searchsorted(times, signups[:, 1] + within, "right")))
    first = times[bought[np.minimum(start, len(bought) - 1)] % (len(times) + 1)]
    return end - start, np.where(end > start, first, 0)


class OpenSignups(StatefulProcessor):
    """Signups of a group of users until their time is over, and the purchases that may count for them."""

    def __init__(self, within: int) -> None:
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.signups = handle.getListState("signups", "rows binary")
        self.purchases = handle.getListState("purchases", "rows binary")
        self.due = handle.getValueState("due", "time long")

    def wake_after(self, time: int) -> None:
        """Look at the group again when an event of ``time`` has had its time, or earlier if that is planned."""
        due = (time + self.within) // 1000 + 1
        planned = self.due.get()
        if planned and planned[0] <= due:
            return
        if planned:
            self.handle.deleteTimer(planned[0])
        self.handle.registerTimer(due)
        self.due.update((due,))

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        earliest = []
        for batch in rows:
            earliest.append(int(batch["time"].min()))
            for state, columns, arrived in (
                (self.purchases, PURCHASE, batch[batch["purchase"]]), (self.signups, SIGNUP, batch[~batch["purchase"]])
            ):
                if len(arrived):
                    state.appendValue((arrived[columns].to_numpy("int64").tobytes(),))
        self.wake_after(min(earliest))
        return iter([])

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        stored = lambda state, columns: np.frombuffer(b"".join(r[0] for r in state.get()), "int64").reshape(-1, len(columns))
        signups, purchases = stored(self.signups, SIGNUP), stored(self.purchases, PURCHASE)
        over = signups[:, 1] + self.within < now
        done, open_signups = signups[over], signups[~over]
        # Signups still to come are not older than the watermark.
        needed = purchases[purchases[:, 1] >= min(now, open_signups[:, 1].min(initial=now))]
        self.due.clear()
        for state, kept in ((self.signups, open_signups), (self.purchases, needed)):
            state.clear()
            if len(kept):
                state.appendValue((kept.tobytes(),))
                self.wake_after(int(kept[:, 1].min()))
        if len(done):
            count, first = count_purchases(done, purchases, self.within)
            yield pd.DataFrame(done, columns=SIGNUP).assign(purchases=count, first=first)

    def close(self) -> None:
        pass


def stream_signup_conversion(
    spark: SparkSession,
    signups_dir: str,
    purchases_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    within_hours: int = 168,
    delay: str = "1 day",
    parts: int = 4,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    user_groups: int = 256,
) -> StreamingQuery:
    """Start the stream, which appends ``event_id, user_id, signup_ts, purchases, first_purchase`` to Parquet files.

    One row per signup, written ``within_hours`` and ``delay`` after it, by the time of the
    slower stream; a stream that has brought nothing since the start holds the time back. A purchase counts for every signup of its user that it follows within
    that time, both ends included. Events later than ``delay`` may be missed. When no
    more events come, :func:`ledgerline.streaming.events.write_heartbeat` in both folders
    releases the last signups. Signups without a time are reported at once.

    The state is kept by ``user_groups`` groups of users, each of which a task holds in memory at
    once: take more for more events a week. A group's signups are dealt into ``parts``, so that
    a very busy user is shared by several tasks. Neither may change while a checkpoint is in use.
    """

    def arrived(folder: str, kind: str, part: str) -> DataFrame:
        return arriving_events(spark, folder, kind, delay, max_files_per_trigger).select(
            F.expr(f"CAST(pmod(xxhash64(user_id), {user_groups}) AS INT)").alias("users"), F.expr(part).alias("part"),
            F.lit(kind == "purchase").alias("purchase"), F.expr("coalesce(user_id, 0L)").alias("user"),
            F.expr("unix_micros(clock)").alias("time"), F.expr("coalesce(event_id, 0L)").alias("event"),
            F.expr("IF(event_id IS NULL, 1L, 0L) + IF(user_id IS NULL, 2L, 0L)").alias("nulls"), "clock",
        )

    signups = arrived(signups_dir, "signup", f"CAST(pmod(xxhash64(event_id, clock), {parts}) AS INT)")
    purchases = arrived(purchases_dir, "purchase", f"explode(sequence(0, {parts - 1}))").where("nulls < 2")
    found = signups.union(purchases).groupBy("users", "part").transformWithStateInPandas(
        OpenSignups(within_hours * HOUR), OUTPUT, "append", "eventTime"
    )
    written = lambda micros: f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + (timestamp_micros({micros}) - TIMESTAMP'1970-01-01 00:00:00Z')"
    # Signups of no known user were looked up under 0.
    found = found.withColumn("purchases", F.expr("IF(nulls < 2, purchases, 0L)")).selectExpr(
        "IF(nulls % 2 = 0, event, NULL) AS event_id", "IF(nulls < 2, user, NULL) AS user_id", f"{written('time')} AS signup_ts",
        "purchases", f"IF(purchases > 0, {written('first')}, NULL) AS first_purchase",
    )
    timeless = event_files(spark, signups_dir, max_files_per_trigger).where("event_type = 'signup' AND ts IS NULL")
    timeless = timeless.selectExpr("event_id", "user_id", "ts AS signup_ts", "0L AS purchases", "ts AS first_purchase")
    writer = (
        found.union(timeless).writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with rocksdb_state(spark):
        return writer.start()
