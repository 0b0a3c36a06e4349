"""snapline: daily market metrics for token subnets, built on Spark DataFrames.

Raw API snapshots land as JSON envelopes ("bronze"). snapline types them
tolerantly, reduces them to one row per entity per day, computes returns,
trailing z-scores, absorption ratios and cross-entity ranks ("gold"), and
serves screening reports, threshold alerts and data-quality checks on top.

Sub-packages:

* ``sources``   -- envelope, page and gold-table readers and writers
* ``functions`` -- column expressions: tolerant JSON field typing, labels, number formats
* ``operators`` -- generic DataFrame operators: latest-row reduction, time-series
  windows, scalable global ranks, greedy digest packing, data-quality checks
* ``plans``     -- the composed jobs: staging, the daily fact, the latest table,
  reports, alerts, ingest, bronze diagnostics, corrections
* ``streaming`` -- incremental (Structured Streaming) versions of the transforms
"""

__version__ = "0.1.0"
