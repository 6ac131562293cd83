"""Batch and streaming analytics of job postings and developer surveys on Spark.

Sub-packages:

- ``functions``: column expressions (casts, dates, the title rule, text forms).
- ``operators``: DataFrame-to-DataFrame building blocks (joins, rates, graphs,
  similarity, keyed merges).
- ``sources`` / ``sinks``: table loading, landing and parsing raw files, writers.
- ``plans``: the models, marts and reports composed from the operators.
- ``streaming``: Structured Streaming versions of the ingest and the marts.
"""

__version__ = "0.1.0"
