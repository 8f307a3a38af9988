"""Reference SQL (DuckDB dialect) for the jobs that follow files line by line and for daily reports.

Files are ordered here by plain windows over whole files, which the chunked jobs must match.
"""

from __future__ import annotations

from loglens.plans.analysis_sql import DATED_CTE, SETTINGS_CTE
from loglens.plans.report_sql import END_MS, NEEDLE, START_MS, UTF16_LENGTH_SQL, WIDTH_MS, bucket_sql, hms_sql, label_sql

UNIQUE_LINES_CTE = f"""{DATED_CTE},
u AS (SELECT *, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t FROM dated
      QUALIFY row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY received_at, line, host) = 1)"""

LINES_AROUND_ERRORS_SQL = f"""WITH {UNIQUE_LINES_CTE},
m AS (SELECT *, coalesce(level = 'ERROR' AND contains(lower(message), '{NEEDLE}'), false) AS is_match,
        row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS rn FROM u),
s AS (SELECT * FROM m QUALIFY bool_or(is_match) OVER (PARTITION BY file_path ORDER BY byte_offset ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)),
b AS (SELECT *, rn - row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS block FROM s)
SELECT file_path, byte_offset, line, is_match, min(byte_offset) OVER (PARTITION BY file_path, block) AS block_offset FROM b"""

EXCEPTION_REPORT_SQL = f"""WITH {UNIQUE_LINES_CTE},
c AS (SELECT *, starts_with(t, chr(9)) OR starts_with(t, 'Caused by: ') AS cont,
        CASE WHEN starts_with(t, 'Caused by: ') THEN split_part(substr(t, 12), ':', 1) END AS cause FROM u),
h AS (SELECT *, max(CASE WHEN NOT cont THEN byte_offset END) OVER (PARTITION BY file_path ORDER BY byte_offset ROWS UNBOUNDED PRECEDING) AS head FROM c),
e AS (SELECT file_path, head, arg_max(cause, byte_offset) FILTER (WHERE cause IS NOT NULL) AS cause FROM h WHERE cont AND head IS NOT NULL GROUP BY ALL)
SELECT c.service, e.cause, count(*) AS n_errors, count(DISTINCT c.host) AS n_hosts,
  min(CAST(c.log_date AS TIMESTAMP) + to_milliseconds(c.tod_ms)) AS first_seen, max(CAST(c.log_date AS TIMESTAMP) + to_milliseconds(c.tod_ms)) AS last_seen
FROM e JOIN c ON c.file_path = e.file_path AND c.byte_offset = e.head GROUP BY c.service, e.cause"""

MERGE_SERVICE_LOGS_SQL = f"""WITH {UNIQUE_LINES_CTE},
s AS (SELECT *, coalesce(last_value(tod_ms IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY byte_offset ROWS UNBOUNDED PRECEDING), 0) AS sort_ms FROM u)
SELECT service, log_date, row_number() OVER (PARTITION BY service, log_date ORDER BY sort_ms, file_path, byte_offset) AS pos, file_path, byte_offset, line FROM s"""

ERROR_KIND_HISTORY_SQL = f"""WITH {DATED_CTE},
k AS (SELECT array_to_string(list_transform(string_split(body, ' '), lambda x: CASE WHEN regexp_matches(x, '[0-9]') THEN '<*>' ELSE x END), ' ') AS kind, log_date, host
      FROM dated WHERE level = 'ERROR' AND body IS NOT NULL),
d AS (SELECT kind, log_date, count(*) AS n, count(DISTINCT host) AS n_hosts FROM k GROUP BY ALL)
SELECT *, CAST(log_date - lag(log_date) OVER (PARTITION BY kind ORDER BY log_date) AS INTEGER) AS days_since_seen FROM d"""

DAILY_REPORTS_SQL = f"""WITH {DATED_CTE},
m AS (SELECT *, {UTF16_LENGTH_SQL} AS chars FROM dated WHERE time_text IS NOT NULL AND message IS NOT NULL AND contains(lower(message), '{NEEDLE}')),
q AS (SELECT *, {label_sql(bucket_sql('tod_ms', START_MS, WIDTH_MS), WIDTH_MS)} AS label FROM m WHERE level IS NOT NULL AND tod_ms > {START_MS} AND tod_ms < {END_MS}),
b AS (SELECT log_date, label, count(*) AS n FROM q WHERE level = 'ERROR' GROUP BY ALL)
SELECT log_date, 'output1' AS report, level || ',' || count(*) AS text FROM q GROUP BY log_date, level
UNION ALL SELECT log_date, 'output2_1', label || ',' || n FROM b
UNION ALL SELECT log_date, 'output2', n || ',' || min(label) FROM b GROUP BY log_date, n
UNION ALL SELECT log_date, 'output3', level || ',' || count(*) FROM dated WHERE level IS NOT NULL GROUP BY log_date, level
UNION ALL SELECT log_date, 'output4', time_text || ',' || sum(chars) FROM m GROUP BY log_date, time_text"""

MISSING_BYTE_RANGES_SQL = """WITH u AS (SELECT file_path, byte_offset AS a, byte_offset + strlen(line) + 1 AS b, received_at AS seen_at FROM log_lines
      QUALIFY row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY received_at, line) = 1),
p AS (SELECT DISTINCT file_path, unnest([0, a, b]) AS x FROM u),
s AS (SELECT file_path, x, lead(x) OVER (PARTITION BY file_path ORDER BY x) AS y FROM p QUALIFY y IS NOT NULL),
t AS (SELECT s.file_path, x, y, min(seen_at) AS seen_at FROM s LEFT JOIN u ON u.file_path = s.file_path AND a <= x AND b >= y GROUP BY ALL),
n AS (SELECT *, min(seen_at) OVER (PARTITION BY file_path ORDER BY x ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM t),
m AS (SELECT *, later IS NOT NULL AND (seen_at IS NULL OR later < seen_at) AS missing FROM n),
i AS (SELECT *, count(*) FILTER (WHERE NOT missing) OVER (PARTITION BY file_path ORDER BY x) AS g FROM m)
SELECT file_path, min(x) AS first_byte, max(y) AS end_byte, arg_max(later, x) AS missing_since,
  CASE WHEN count(seen_at) = count(*) THEN max(seen_at) END AS filled_at
FROM i WHERE missing GROUP BY file_path, g"""

COMPACT_LOG_FILES_SQL = f"""WITH {UNIQUE_LINES_CTE},
f AS (SELECT service, log_date, file_path, sum(strlen(line) + 1) AS n_bytes, count(*) AS n_lines FROM u GROUP BY ALL)
SELECT service, log_date, file_path, coalesce(sum(n_bytes) OVER (PARTITION BY service, log_date ORDER BY file_path
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS archive_start, n_bytes, n_lines FROM f"""

# An address is a whole run of digits and dots.
REDACT_SHARED_LOGS_SQL = r"""WITH r AS (SELECT *, regexp_extract_all(line, '[0-9.]+') AS runs, regexp_split_to_array(line, '[0-9.]+') AS rest FROM log_lines),
a AS (SELECT address, row_number() OVER (ORDER BY min(received_at), address) AS n FROM (SELECT received_at, unnest(runs) AS address FROM r)
      WHERE regexp_full_match(address, '((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}') AND NOT suffix(address, '.') GROUP BY address),
m AS (SELECT map(coalesce(list(address), []), coalesce(list('ip-' || n), [])) AS names FROM a)
SELECT file_path, byte_offset, received_at,
  array_to_string(list_transform(range(1, len(rest) + 1), lambda i: rest[i] || coalesce(names[runs[i]], runs[i], '')), '') AS line,
  len(list_filter(runs, lambda x: names[x] IS NOT NULL)) AS n_replaced FROM r, m"""

VERIFY_SAVED_REPORTS_SQL = f"""WITH {SETTINGS_CTE},
b AS (SELECT setting_id, w, tod_ms - ((tod_ms - s) % w + w) % w AS b, count(*) FILTER (WHERE received_at < TIMESTAMP '2026-03-12 00:00:00') AS saved_n, count(*) AS current_n
      FROM hits WHERE level = 'ERROR' AND w > 0 GROUP BY 1, 2, 3)
SELECT setting_id, {hms_sql('b')} || '-' || {hms_sql('b + w')} AS interval_label, saved_n, current_n FROM b WHERE saved_n <> current_n"""
