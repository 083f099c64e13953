"""Football match analytics on Spark.

The package turns a feed of football match events into validated, deduplicated
events, per-match running and final statistics, expected-goals and
win-probability scores, trained models and feed metrics. Everything is a
function from DataFrames to DataFrames, so the same operators serve batch jobs
and Structured Streaming queries.

Sub-packages:

- ``sources``: reading tables, broker messages and stored snapshots; sinks.
- ``functions``: column expressions shared by the operators.
- ``operators``: the batch operators (dedupe, statistics, scoring, training...).
- ``streaming``: stateful streaming jobs built on the same operators.
- ``plans``: ready-to-run jobs that read the tables of a data folder.
"""

__all__ = ["session"]
