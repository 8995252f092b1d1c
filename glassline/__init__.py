"""glassline: turn changes in auto-glass service-job tables into partner status messages.

The library is a set of Spark DataFrame operators and Structured Streaming jobs:

* ``functions``  - column expressions (name splitting, phone picking, flags, ids, times).
* ``sources``    - typed readers for the operational tables and feeds, and idempotent sinks.
* ``operators``  - table operators: the job snapshot, change detection and debounce,
                   the message queue, time zones, message parsing and delivery.
* ``plans``      - end-to-end batch jobs that compose the operators over a source folder.
* ``streaming``  - Structured Streaming jobs that keep the queue and outbox current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
