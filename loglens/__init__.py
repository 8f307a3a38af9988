"""loglens: report jobs over plain-text application logs, written as Spark DataFrame plans.

The package turns raw log lines (``HH:mm:ss.SSS [thread] LEVEL logger - message``) into a typed
event table and computes level counts, error counts per time bucket, message lengths per
timestamp and a family of related reports. Every operator is a function from DataFrame to
DataFrame built from Spark's own column expressions, so the same code runs on a laptop and on a
cluster.

Subpackages:

* ``functions`` -- column expressions (parsing, time of day, lengths, labels).
* ``sources`` -- readers and writers (log tables, text files, saved reports, report text).
* ``operators`` -- filters, aggregations, orderings, pattern and per-file operators.
* ``plans`` -- whole jobs that read tables from a folder and return a result DataFrame.
* ``streaming`` -- Structured Streaming versions of the reports and of ingestion.
"""

__version__ = "0.1.0"
