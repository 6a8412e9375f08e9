"""newswire: incremental news-feed ingestion as Spark DataFrame jobs.

The library turns the steps of a feed ingestion service into composable
DataFrame operators: fetch and parse RSS documents, keep entries newer than a
stored cursor, remove duplicates, shape and transliterate fields, publish
entries as JSON messages, and load a topic into a target table so that
re-running a job never stores a row twice.

Subpackages:

- ``functions``: column expressions (timestamps, transliteration, JSON codec).
- ``operators``: DataFrame -> DataFrame steps (shape, dedup, cursors, reports).
- ``sources``: feeds, topics, target tables and the cursor store.
- ``streaming``: Structured Streaming consumer and producer.
- ``plans``: the composite jobs and the table-driven queries built from them.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
