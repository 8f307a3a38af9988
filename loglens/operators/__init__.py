"""DataFrame-to-DataFrame operators over parsed log lines.

* ``structure`` -- fields, time of day, buckets, lengths, rows lacking fields.
* ``filters`` -- time range, text search, level, regex.
* ``reports`` -- the core reports and the steps that thin and order them.
* ``patterns`` -- regex match instances and their counts, longest match per level.
* ``manifest`` -- calendar dates, services, gaps and delays from the file manifest.
* ``files`` -- re-sent copies, per-file summaries, shared timestamps, error bursts, stack traces.
* ``stats`` -- length statistics, top-k lists, malformed shares, the noon reading, loggers.
* ``settings`` -- the range and bucket reports for every stored parameter set in one pass.
* ``sketches`` -- approximate distinct counts, quantiles, heavy hitters, sampled shares.
* ``ordering`` -- global row numbers without a single-task window.
* ``templates``, ``anomalies``, ``classifier`` -- results learned from the data.
"""
