"""Structured Streaming versions of reports that must keep up with arriving files.

Each stream reads a folder that files keep landing in, keeps its progress (and
any aggregation state) in a checkpoint folder, and writes so that a replayed
micro-batch cannot double-count: the file sink commits through its own log, and
``foreachBatch`` writers overwrite a folder named after the batch id. Stopping
and restarting with the same checkpoint resumes where the stream left off.

For large aggregation state, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from ledgerline.streaming.completed_orders import stream_completed_orders
from ledgerline.streaming.department_revenue import current_department_revenue, stream_department_revenue
from ledgerline.streaming.events import write_heartbeat
from ledgerline.streaming.hourly_sales import current_hourly_sales, late_purchases, stream_hourly_sales
from ledgerline.streaming.signup_conversion import stream_signup_conversion
from ledgerline.streaming.word_count import current_word_counts, stream_word_count

__all__ = [
    "stream_completed_orders",
    "stream_department_revenue",
    "current_department_revenue",
    "stream_word_count",
    "current_word_counts",
    "stream_hourly_sales",
    "current_hourly_sales",
    "late_purchases",
    "stream_signup_conversion",
    "write_heartbeat",
]
