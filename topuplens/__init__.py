"""topuplens: Spark-native monitoring of mobile top-up (recharge) notifications.

The library turns landed service-log records (JSON text from a message bus)
into order, success, amount and latency KPIs per day, hour, minute and
province, for batch jobs and Structured Streaming alike, and serves and
maintains the hash-counter view that dashboards read.

Modules:

- ``functions``: column expressions (JSON fields, amounts, 17-digit times).
- ``sources``: the landed log, bus streams, dimension and counter tables.
- ``operators``: DataFrame -> DataFrame building blocks and reports.
- ``streaming``: micro-batch jobs with replay-safe per-batch outputs.
- ``plans``: end-to-end jobs (batch, backfill, streaming, counter export).
"""

__version__ = "0.1.0"
