"""starmart: a Spark-native museum star-schema pipeline and its analytics.

The package turns raw museum listing scrapes, monthly city temperatures and
keyed JSON documents (categories, traveler counts, rating histograms, tags,
quotes and reviews) into staging tables, a six-table star schema and a set of
quality and analytics reports.  Every job is a composition of DataFrame
operations that Catalyst plans and Spark executes across the cluster.

Layout:

* ``sources``    readers and writers: declared-schema CSV, keyed JSON documents,
                 Parquet/JSON Lines sinks and catalog tables.
* ``functions``  column expressions (address parsing, count parsing, terms).
* ``operators``  reusable DataFrame operators (dense surrogate keys, latest row
                 per key, global ranks, type-2 history).
* ``plans``      the jobs: staging, star schema, quality, listing, weather and
                 text analytics, file exports.
* ``streaming``  Structured Streaming ingestion that keeps keyed tables current.
"""

__version__ = "0.1.0"
