"""eventide: event-stream analytics on Spark.

The library turns raw delimited message lines (as they land from a message
topic or a line socket) into typed records and runs the classic stream
operators over them: row transforms and routing, per-event running
aggregates, event-time and processing-time windows, count windows,
watermarks and late-data handling, early-firing triggers, evictors, keyed
state and enrichment from a changing control stream.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes
with ``df.transform``. Results that depend on arrival order take that order
from columns (by default ``arrival_ts, shard, msg_offset``), never from the
physical order of rows, so they are the same however Spark partitions the
work.
"""

ARRIVAL_ORDER = ("arrival_ts", "shard", "msg_offset")
MESSAGE_KEY = ("shard", "msg_offset")
