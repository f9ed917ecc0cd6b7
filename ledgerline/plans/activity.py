"""The user log as structured events, and the visits they make up."""

from __future__ import annotations

import datetime as dt
import re
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_SCHEMA = (
    "event_time timestamp_ntz, level string, fields array<struct<name:string,value:string>>, words array<string>"
)
_TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", re.ASCII)


def log_event(line: dict[str, Any]) -> tuple[Any, ...]:
    """One log line as time, level, ``name=value`` fields and the other words; a NULL line has none."""
    tokens = [token for token in re.split("[ \t]", line["value"] or "") if token]
    written = " ".join(tokens[:2])
    try:
        time = dt.datetime.fromisoformat(written) if _TIME.fullmatch(written) else None
    except ValueError:  # an impossible day or time
        time = None
    fields, words = [], []
    for token in tokens[3:]:
        name, equals, value = token.partition("=")
        if name and equals:
            fields.append({"name": name, "value": value})
        else:
            words.append(token)
    return time, tokens[2] if len(tokens) > 2 else None, fields, words


def user_activity(events: DataFrame) -> DataFrame:
    """``user_name``, ``event_time`` and ``orders`` named, for events that have a time and a user."""
    return events.select(
        F.expr("get(filter(fields, f -> f.name = 'user'), 0).value").alias("user_name"),
        "event_time",
        F.expr("transform(filter(fields, f -> f.name = 'order' AND f.value <> ''), f -> f.value)").alias("orders"),
    ).where("event_time IS NOT NULL AND user_name <> ''")


def user_log_sessions(activity: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits of each user: runs of :func:`user_activity` rows with no pause over ``pause_minutes``.

    Rows of one user within the same stretch of that many minutes always share a
    visit. So they are first summed per stretch, and only the stretches, whose
    number the calendar bounds, are put in order per user.
    """
    minutes = "unix_date(DATE(event_time)) * 1440L + hour(event_time) * 60 + minute(event_time)"
    rows = activity.withColumn("stretch", F.expr(f"floor(({minutes}) / {pause_minutes})"))
    stretches = rows.groupBy("user_name", "stretch").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("lines")
    )
    in_time = Window.partitionBy("user_name").orderBy("first")
    opens = F.expr(f"`first` > before + INTERVAL {pause_minutes} MINUTES OR before IS NULL")
    stretches = (
        stretches.withColumn("before", F.lag("last").over(in_time))
        .withColumn("session_start", F.last(F.when(opens, F.col("first")), ignorenulls=True).over(in_time))
        .select("user_name", "stretch", "session_start", "last", "lines")
    )
    visits = stretches.groupBy("user_name", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("lines").alias("lines")
    )
    named = rows.select("user_name", "stretch", F.explode("orders").alias("order")).distinct()
    named = named.join(stretches, ["user_name", "stretch"]).select("user_name", "session_start", "order").distinct()
    named = named.groupBy("user_name", "session_start").agg(F.count("*").alias("orders"))
    return visits.join(named, ["user_name", "session_start"], "left").select(
        "user_name", "session_start", "session_end", "lines", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )


def peak_visits_hourly(visits: DataFrame, linger_minutes: int = 30) -> DataFrame:
    """Per hour with an open visit: how many there were, the most at once, and the first second with so many.

    A visit stays open for ``linger_minutes`` after its ``session_end``, that second
    included. It is cut at the full hours. Within an hour only its comings and goings per
    second matter, so a busy hour is summed up before it is put in order.
    """
    until = F.expr(f"session_end + INTERVAL {linger_minutes} MINUTES")
    number = "unix_date(CAST({0} AS DATE)) * 24L + hour({0})"
    open_visits = visits.select("session_start", until.alias("until")).select(
        "*", F.expr(f"explode(sequence({number.format('session_start')}, {number.format('until')}))").alias("number")
    ).withColumn("hour", F.expr("timestampadd(HOUR, number, TIMESTAMP_NTZ'1970-01-01 00:00:00')"))
    second = "minute({0}) * 60 + second({0})"
    comes = f"named_struct('second', if(session_start < hour, 0, {second.format('session_start')}), 'change', 1)"
    # A visit that outlasts the hour does not leave in it.
    goes = f"named_struct('second', if(until >= hour + INTERVAL 1 HOUR, 3600, 1 + {second.format('until')}), 'change', -1)"
    changes = open_visits.select("hour", F.expr(f"explode(array({comes}, {goes}))").alias("c")).where("c.second < 3600")
    changes = changes.groupBy("hour", "c.second").agg(
        F.sum("c.change").alias("change"), F.sum(F.expr("if(c.change > 0, 1, 0)")).alias("came")
    )
    at_once = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    peaks = changes.withColumn("at_once", at_once).groupBy("hour").agg(
        F.sum("came").alias("visits"), F.max(F.struct("at_once", (-F.col("second")).alias("earliest"))).alias("peak")
    )
    return peaks.select(
        "hour", "visits", F.col("peak.at_once").alias("peak_visits"),
        F.expr("timestampadd(SECOND, -peak.earliest, hour)").alias("peak_time"),
    )
