"""adega: feedback and sales analytics for a wine retailer, written as Spark jobs.

Raw exports (sales and comment CSV lines, fetched news-feed entries and web
feedback submissions) land in bronze tables, are typed into silver tables with
per-row reject reasons, cleaned and scored for sentiment, turned into
per-customer features and k-means segments, and loaded into a star schema.

Layout:

* ``functions``  column expressions: cell parsing, dates, text cleaning, labels
* ``operators``  DataFrame -> DataFrame building blocks: keys, anti-join loads,
                 constraint checks, flags
* ``sources``    readers for CSV exports, feeds, feedback bodies and bronze
* ``plans``      the jobs: silver loads, cleaning, sentiment, segments, gold,
                 reports
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       one runnable entry per job, taking ``(spark, folder)``
"""

__all__ = ["session", "tables", "warehouse", "jobs"]
