"""Jobs: read a folder of tables, run operators, return a DataFrame (or write outputs).

* ``report_jobs``, ``analysis_jobs``, ``sketch_jobs``, ``model_jobs`` -- read-only jobs.
* ``batch_runs`` -- jobs that write: all reports of a run, ingestion, incremental ingestion,
  merging late lines.
* ``report_sql``, ``analysis_sql`` -- DuckDB reference SQL stating what each job returns; the
  tests compare the jobs with it.
"""
