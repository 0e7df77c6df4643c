"""filingscope: event-study text analytics on Apache Spark.

The library turns landed company filings, company overview payloads and daily
share prices into labelled datasets, profiles the filing corpus and trains
direction classifiers, all as Spark DataFrame and MLlib jobs.

Layout:

* ``functions``  column expressions (text cleaning, header parsing, labels)
* ``sources``    readers and writers (payload decoding, filing trees, CSV, JDBC)
* ``operators``  DataFrame-to-DataFrame building blocks (as-of joins, keyed
  inserts, ranking, statistics, features, models)
* ``plans``      the end-to-end jobs that compose the operators
* ``streaming``  incremental versions of the ingest jobs
"""

__version__ = "0.1.0"
