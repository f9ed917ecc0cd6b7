"""Crediting purchases to what the same user did last before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.asof import last_before


def purchase_attribution(events: DataFrame) -> DataFrame:
    """Every purchase with the time and type of its user's latest earlier activity of another kind.

    If several types share that time, the least one counts. Both are NULL for a user's
    first purchases, and for purchases without a user or a time.
    """
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "ts", "value")
    activity = events.where("event_type <> 'purchase'").groupBy("user_id", "ts").agg(F.min("event_type").alias("last_type"))
    credited = last_before(purchases, activity, "user_id", "ts", ["last_type"], time_col="last_ts")
    return credited.select("event_id", "user_id", "ts", "value", "last_type", "last_ts")


PURCHASE_ATTRIBUTION_SQL = """
WITH activity AS (
  SELECT user_id, ts, MIN(event_type) AS last_type FROM events
  WHERE event_type <> 'purchase' AND ts IS NOT NULL GROUP BY user_id, ts
)
SELECT p.event_id, p.user_id, p.ts, p.value, a.last_type, a.ts AS last_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p ASOF LEFT JOIN activity a ON p.user_id = a.user_id AND p.ts > a.ts
"""
