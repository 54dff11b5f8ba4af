"""tradeloom: bilateral trade panels on Spark.

The library turns landed trade records, raw provider responses, country-year
indicators and directed country-pair attributes into an enriched trade panel
and a coverage, missing-data and statistics report. Every step is a plain
``DataFrame -> DataFrame`` function so that Catalyst can push filters into the
scans, prune columns and plan the joins.

Layout:

* ``tradeloom.functions`` - column expressions (text cleaning, number
  reading, direction-free pair keys).
* ``tradeloom.sources`` - readers and writers of the landed tables.
* ``tradeloom.operators`` - the relational steps (lookups, collapses, pivots,
  joins, report tables, gravity estimation).
* ``tradeloom.plans`` - the composite jobs that chain the operators, plus the
  per-table jobs that run them over a folder of tables.
* ``tradeloom.streaming`` - the incremental versions of the payload jobs.
"""

__version__ = "0.1.0"
