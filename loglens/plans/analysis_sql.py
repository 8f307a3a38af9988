"""Reference SQL (DuckDB dialect) for the analysis and batch jobs, used to test them.

Each constant states, over the tables registered as views under their own names, what the job
of the same name returns. Ordered work (bursts, stack traces) is written here as plain windows
over whole files: a brute-force statement of the result that the chunked Spark plans must match.
"""

from __future__ import annotations

from loglens.plans.report_sql import (
    END_MS,
    NEEDLE,
    PARSED_LINES_CTE,
    REGEX,
    START_MS,
    UTF16_LENGTH_SQL,
    bucket_sql,
    hms_sql,
)

FILE_DATE_SQL = "TRY_CAST(NULLIF(regexp_extract(file_path, 'app[.]([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1), '') AS DATE)"
TIME_OK_SQL = "regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{{3}}')"


def tod_sql(c: str) -> str:
    return (
        f"CASE WHEN {TIME_OK_SQL.format(c=c)} THEN CAST(substr({c}, 1, 2) AS BIGINT) * 3600000 "
        f"+ CAST(substr({c}, 4, 2) AS BIGINT) * 60000 + CAST(substr({c}, 7, 2) AS BIGINT) * 1000 "
        f"+ CAST(substr({c}, 10, 3) AS BIGINT) END"
    )


def utf16_sql(c: str) -> str:
    return UTF16_LENGTH_SQL.replace("message", c)


MATCHES_CTE = f"""{PARSED_LINES_CTE},
m AS (SELECT *, list_filter(regexp_extract_all(body, '{REGEX}', 0), lambda x: x <> '') AS ms
      FROM parsed WHERE body IS NOT NULL),
inst AS (SELECT file_path, byte_offset, time_text, level, CAST(pos AS INTEGER) AS pos, ms[pos + 1] AS instance
         FROM (SELECT *, unnest(range(len(ms))) AS pos FROM m))"""

EXTRACT_PATTERN_INSTANCES_SQL = f"""WITH {MATCHES_CTE}
SELECT file_path, byte_offset, time_text, level, pos, instance FROM inst"""

PATTERN_INSTANCE_COUNTS_SQL = f"""WITH {MATCHES_CTE}
SELECT instance, CAST(count(*) AS BIGINT) AS n,
  CAST(count(DISTINCT file_path || chr(1) || CAST(byte_offset AS VARCHAR)) AS BIGINT) AS n_lines
FROM inst GROUP BY instance"""

LONGEST_MATCH_BY_LEVEL_SQL = f"""WITH {MATCHES_CTE},
r AS (SELECT level, CAST(list_max(list_transform(ms, lambda x: {utf16_sql('x')})) AS INTEGER) AS match_chars,
        {UTF16_LENGTH_SQL} AS n_chars
      FROM m WHERE level IS NOT NULL AND len(ms) > 0),
best AS (SELECT level, max(match_chars) AS match_chars FROM r GROUP BY level)
SELECT r.level, r.match_chars, max(r.n_chars) AS n_chars
FROM r JOIN best USING (level, match_chars) GROUP BY r.level, r.match_chars"""

DATED_CTE = f"""{PARSED_LINES_CTE},
dated AS (SELECT p.*, COALESCE(f.log_date, {FILE_DATE_SQL.replace('file_path', 'p.file_path')}) AS log_date, f.service
          FROM parsed p LEFT JOIN log_files f ON p.file_path = f.file_path)"""

EVENT_DATES_FROM_FILE_NAMES_SQL = f"""WITH {DATED_CTE}
SELECT file_path, byte_offset, log_date, CAST(log_date AS TIMESTAMP) + to_milliseconds(tod_ms) AS event_time
FROM dated WHERE tod_ms IS NOT NULL"""

LEVEL_COUNTS_BY_HOST_DAY_SQL = f"""WITH {DATED_CTE}
SELECT host, log_date, level, CAST(count(*) AS BIGINT) AS n FROM dated
WHERE level IS NOT NULL GROUP BY host, log_date, level"""

LEVEL_COUNTS_BY_SERVICE_SQL = f"""WITH {DATED_CTE}
SELECT service, level, CAST(count(*) AS BIGINT) AS n FROM dated
WHERE level IS NOT NULL GROUP BY service, level"""

MANIFEST_GAPS_SQL = """
SELECT file_path, 'no_lines' AS kind, CAST(0 AS BIGINT) AS n_rows FROM log_files
WHERE file_path NOT IN (SELECT file_path FROM log_lines)
UNION ALL
SELECT file_path, 'not_listed' AS kind, CAST(count(*) AS BIGINT) AS n_rows FROM log_lines
WHERE file_path NOT IN (SELECT file_path FROM log_files) GROUP BY file_path"""

LATE_ARRIVALS_SQL = f"""WITH {DATED_CTE},
d AS (SELECT host, epoch_us(received_at) - epoch_us(CAST(log_date AS TIMESTAMP) + to_milliseconds(tod_ms)) AS delay_us
      FROM dated WHERE tod_ms IS NOT NULL)
SELECT host, CAST(count(*) AS BIGINT) AS n_timed, CAST(count(*) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS n_late,
  CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d GROUP BY host"""

ERROR_COUNTS_BY_DAY_BUCKET_SQL = f"""WITH {DATED_CTE}
SELECT log_date, CAST(log_date AS TIMESTAMP) + to_milliseconds(tod_ms - tod_ms % 600000) AS bucket_start,
  CAST(count(*) AS BIGINT) AS n
FROM dated WHERE level = 'ERROR' AND tod_ms IS NOT NULL GROUP BY 1, 2"""

DEDUPE_RESENT_LINES_SQL = """
SELECT host, file_path, byte_offset, line, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY received_at, line, host) AS rn
  FROM log_lines) WHERE rn = 1"""

FILE_LINE_SUMMARY_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, min(host) AS host, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT byte_offset) AS BIGINT) AS n_positions,
  CAST(count(*) FILTER (WHERE tod_ms IS NULL OR level IS NULL OR message IS NULL) AS BIGINT) AS n_malformed,
  CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS n_errors,
  min(tod_ms) AS first_tod_ms, max(tod_ms) AS last_tod_ms
FROM parsed GROUP BY file_path"""

REPEATED_TIMESTAMPS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, time_text, CAST(count(DISTINCT byte_offset) AS BIGINT) AS n_lines
FROM parsed WHERE tod_ms IS NOT NULL GROUP BY file_path, time_text HAVING count(DISTINCT byte_offset) >= 2"""

ERROR_BURSTS_SQL = f"""WITH {PARSED_LINES_CTE},
e AS (SELECT file_path, byte_offset, min(tod_ms) AS tod_ms FROM parsed
      WHERE level = 'ERROR' AND tod_ms IS NOT NULL GROUP BY file_path, byte_offset),
s AS (SELECT *, CASE WHEN lag(tod_ms) OVER w IS NULL OR tod_ms - lag(tod_ms) OVER w > 60000 THEN 1 ELSE 0 END AS new_burst
      FROM e WINDOW w AS (PARTITION BY file_path ORDER BY tod_ms, byte_offset)),
g AS (SELECT *, sum(new_burst) OVER (PARTITION BY file_path ORDER BY tod_ms, byte_offset ROWS UNBOUNDED PRECEDING) AS burst
      FROM s)
SELECT file_path, min(tod_ms) AS burst_start_ms, max(tod_ms) AS burst_end_ms, CAST(count(*) AS BIGINT) AS n_errors
FROM g GROUP BY file_path, burst HAVING count(*) >= 3"""

GROUP_MULTILINE_ERRORS_SQL = """
WITH u AS (
  SELECT file_path, byte_offset,
    CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
  FROM (SELECT *, row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY received_at, line, host) AS rn
        FROM log_lines) WHERE rn = 1),
c AS (SELECT *, (starts_with(line, chr(9)) OR starts_with(line, 'Caused by: ')) AS cont FROM u),
h AS (SELECT *, max(CASE WHEN NOT cont THEN byte_offset END)
        OVER (PARTITION BY file_path ORDER BY byte_offset ROWS UNBOUNDED PRECEDING) AS head FROM c),
heads AS (SELECT file_path, byte_offset, string_split(rtrim(line, ' '), ' ')[3] AS level FROM c WHERE NOT cont)
SELECT h.file_path, h.head AS byte_offset, heads.level, CAST(count(*) AS BIGINT) AS n_continuations,
  bool_or(starts_with(h.line, 'Caused by: ')) AS has_cause
FROM h JOIN heads ON h.file_path = heads.file_path AND h.head = heads.byte_offset
WHERE h.cont AND h.head IS NOT NULL GROUP BY h.file_path, h.head, heads.level"""

MESSAGE_LENGTH_STATS_BY_LEVEL_SQL = f"""WITH {PARSED_LINES_CTE},
l AS (SELECT level, {UTF16_LENGTH_SQL} AS c FROM parsed WHERE level IS NOT NULL AND message IS NOT NULL)
SELECT level, CAST(count(*) AS BIGINT) AS n, min(c) AS min_chars, max(c) AS max_chars,
  CAST(sum(c) AS BIGINT) AS total_chars, CAST(sum(c) AS DOUBLE) / count(*) AS avg_chars
FROM l GROUP BY level"""

BUSIEST_SECONDS_TOP_K_SQL = f"""WITH {PARSED_LINES_CTE},
s AS (SELECT tod_ms // 1000 AS sec, CAST(count(*) AS BIGINT) AS n FROM parsed WHERE tod_ms IS NOT NULL GROUP BY 1),
l AS (SELECT {hms_sql('sec * 1000')} AS second_label, n FROM s)
SELECT CAST(row_number() OVER (ORDER BY n DESC, second_label) AS INTEGER) AS pos, second_label, n
FROM l ORDER BY n DESC, second_label LIMIT 20"""

TOP_ERROR_MESSAGES_SQL = f"""WITH {PARSED_LINES_CTE},
b AS (SELECT body, CAST(count(*) AS BIGINT) AS n FROM parsed WHERE level = 'ERROR' AND body IS NOT NULL GROUP BY body)
SELECT CAST(row_number() OVER (ORDER BY n DESC, body) AS INTEGER) AS pos, body, n
FROM b ORDER BY n DESC, body LIMIT 50"""

MALFORMED_SHARE_BY_HOST_SQL = f"""WITH {PARSED_LINES_CTE},
r AS (SELECT host, CASE WHEN tod_ms IS NULL THEN 'tod_ms' WHEN level IS NULL THEN 'level'
                        WHEN message IS NULL THEN 'message' END AS reason FROM parsed),
t AS (SELECT host, CAST(count(*) AS BIGINT) AS n_lines FROM r GROUP BY host)
SELECT r.host, r.reason, CAST(count(*) AS BIGINT) AS n_malformed, t.n_lines,
  CAST(count(*) AS DOUBLE) / t.n_lines AS share
FROM r JOIN t USING (host) WHERE r.reason IS NOT NULL GROUP BY r.host, r.reason, t.n_lines"""

NOON_FOLD_DIFFERENCES_SQL = f"""WITH {PARSED_LINES_CTE},
q AS (SELECT level, tod_ms,
        CASE WHEN tod_ms >= 43200000 AND tod_ms < 46800000 THEN tod_ms - 43200000 ELSE tod_ms END AS folded
      FROM parsed WHERE tod_ms IS NOT NULL AND level IS NOT NULL AND message IS NOT NULL),
c AS (SELECT level, CAST(count(*) FILTER (WHERE tod_ms > 1800000 AND tod_ms < 45600000) AS BIGINT) AS n_24h,
        CAST(count(*) FILTER (WHERE folded > 1800000 AND folded < 2400000) AS BIGINT) AS n_folded
      FROM q GROUP BY level)
SELECT level, n_24h, n_folded FROM c WHERE n_24h > 0 OR n_folded > 0"""

SETTINGS_CTE = f"""{PARSED_LINES_CTE},
st AS (SELECT setting_id, {tod_sql('start_time')} AS s, {tod_sql('end_time')} AS e,
         CAST(interval_s AS BIGINT) * 1000 AS w, lower(pattern) AS p FROM report_settings),
ok AS (SELECT * FROM st WHERE s IS NOT NULL AND e IS NOT NULL AND p IS NOT NULL),
hits AS (SELECT ok.setting_id, ok.s, ok.w, parsed.level, parsed.tod_ms, parsed.received_at FROM parsed JOIN ok
         ON parsed.tod_ms > ok.s AND parsed.tod_ms < ok.e AND contains(lower(parsed.message), ok.p)
         WHERE parsed.level IS NOT NULL AND parsed.message IS NOT NULL)"""

LEVEL_COUNTS_FOR_ALL_SETTINGS_SQL = f"""WITH {SETTINGS_CTE}
SELECT setting_id, level, CAST(count(*) AS BIGINT) AS n FROM hits GROUP BY setting_id, level"""

ERROR_INTERVALS_FOR_ALL_SETTINGS_SQL = f"""WITH {SETTINGS_CTE},
b AS (SELECT setting_id, w, tod_ms - ((tod_ms - s) % w + w) % w AS b, CAST(count(*) AS BIGINT) AS n
      FROM hits WHERE level = 'ERROR' AND w > 0 GROUP BY 1, 2, 3)
SELECT setting_id, {hms_sql('b')} || '-' || {hms_sql('b + w')} AS interval_label, n FROM b"""

REPORT_LINES_CTE = """
rl AS (SELECT report_path, line_no, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM interval_count_lines),
rc AS (SELECT report_path, line_no, f[1] AS interval_label, f[2] AS f2,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS v FROM rl)"""

READ_INTERVAL_COUNTS_SQL = f"""WITH {REPORT_LINES_CTE}
SELECT report_path, line_no, interval_label, CAST(v AS BIGINT) AS n FROM rc WHERE v IS NOT NULL"""

SAVED_REPORT_LINE_CHECK_SQL = f"""WITH {REPORT_LINES_CTE}
SELECT report_path, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE f2 IS NOT NULL AND v IS NOT NULL) AS BIGINT) AS n_accepted,
  CAST(count(*) FILTER (WHERE f2 IS NOT NULL AND v IS NULL) AS BIGINT) AS n_skipped,
  CAST(count(*) FILTER (WHERE f2 IS NULL) AS BIGINT) AS n_missing
FROM rc GROUP BY report_path"""

REORDER_SAVED_INTERVAL_COUNTS_SQL = f"""WITH {REPORT_LINES_CTE}
SELECT report_path, CAST(v AS BIGINT) AS n, min(interval_label) AS interval_label FROM rc
WHERE v IS NOT NULL GROUP BY report_path, v ORDER BY report_path, n DESC"""

SORT_REPORT_BY_KEY_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT time_text, CAST(sum({UTF16_LENGTH_SQL}) AS BIGINT) AS n_chars FROM parsed
      WHERE time_text IS NOT NULL AND message IS NOT NULL AND contains(lower(message), lower('{NEEDLE}'))
      GROUP BY time_text)
SELECT CAST(row_number() OVER (ORDER BY time_text) AS BIGINT) AS pos, time_text, n_chars FROM c"""

WRITE_REPORT_CSV_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT level, count(*) AS n FROM parsed WHERE level IS NOT NULL GROUP BY level)
SELECT CAST(row_number() OVER (ORDER BY level) AS BIGINT) AS pos, coalesce(level, '') || ',' || CAST(n AS VARCHAR) AS text
FROM c"""

RUN_ALL_REPORTS_SQL = f"""WITH {PARSED_LINES_CTE},
q AS (SELECT * FROM parsed WHERE level IS NOT NULL AND message IS NOT NULL AND tod_ms > {START_MS}
        AND tod_ms < {END_MS} AND contains(lower(message), lower('{NEEDLE}'))),
eb AS (SELECT {bucket_sql('tod_ms', START_MS, 600000)} AS b, count(*) AS n FROM q WHERE level = 'ERROR' GROUP BY 1)
SELECT 'output1' AS report, CAST(count(DISTINCT level) AS BIGINT) AS n_rows FROM q
UNION ALL SELECT 'output2_1', CAST(count(*) AS BIGINT) FROM eb
UNION ALL SELECT 'output2', CAST(count(DISTINCT n) AS BIGINT) FROM eb
UNION ALL SELECT 'output3', CAST(count(DISTINCT level) AS BIGINT) FROM parsed
UNION ALL SELECT 'output4', CAST(count(DISTINCT time_text) AS BIGINT) FROM parsed
  WHERE time_text IS NOT NULL AND message IS NOT NULL AND contains(lower(message), lower('{NEEDLE}'))"""

EVENTS_CTE = f"""{PARSED_LINES_CTE},
ev AS (SELECT p.host, p.file_path, p.byte_offset, {FILE_DATE_SQL.replace('file_path', 'p.file_path')} AS log_date,
         p.tod_ms, p.level, p.message, p.received_at, f.service, f.arrived_at
       FROM parsed p LEFT JOIN log_files f ON p.file_path = f.file_path
       WHERE p.tod_ms IS NOT NULL AND p.level IS NOT NULL AND p.message IS NOT NULL)"""

INGEST_LOG_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT host, file_path, byte_offset, log_date, CAST(log_date AS TIMESTAMP) + to_milliseconds(tod_ms) AS event_time,
  level, message, received_at, service FROM ev"""

INCREMENTAL_INGEST_WITH_RESTART_SQL = f"""WITH {EVENTS_CTE}
SELECT file_path, byte_offset, CAST(log_date AS TIMESTAMP) + to_milliseconds(tod_ms) AS event_time,
  level, message, arrived_at AS file_arrived_at FROM ev WHERE arrived_at IS NOT NULL"""

UPSERT_LATE_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, CAST({FILE_DATE_SQL} AS TIMESTAMP) + to_milliseconds(tod_ms) AS event_time,
  level, message, received_at
FROM parsed WHERE tod_ms IS NOT NULL AND level IS NOT NULL AND message IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY received_at, line, host) = 1"""

ERROR_COUNTS_BY_LOGGER_SQL = f"""WITH {PARSED_LINES_CTE},
p AS (SELECT level, instr(t, ' - ') AS sep, regexp_split_to_array(trim(split_part(t, ' - ', 1), ' '), ' +') AS tk
      FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
            FROM parsed)),
l AS (SELECT level, CASE WHEN sep > 0 AND len(tk) >= 4 THEN tk[-1] END AS logger FROM p)
SELECT logger, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS n_errors,
  CAST(count(*) FILTER (WHERE level = 'ERROR') AS DOUBLE) / count(*) AS error_share
FROM l WHERE logger IS NOT NULL GROUP BY logger"""

ERROR_SHARE_BY_SERVICE_DAY_SQL = f"""WITH {DATED_CTE}
SELECT service, log_date, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS n_errors,
  CAST(count(*) FILTER (WHERE level = 'ERROR') AS DOUBLE) / count(*) AS error_share
FROM dated WHERE level IS NOT NULL GROUP BY service, log_date"""
