"""Reference SQL (DuckDB dialect) for the core report jobs, used to test them.

Each constant states, in plain SQL over the tables registered as views under their own names,
what the job of the same name returns. The parsing rules are spelled out once in
``PARSED_LINES_CTE``; DuckDB's RE2 regexes share the syntax used here with Java's.
"""

from __future__ import annotations

START_MS = 13 * 3_600_000 + 250  # 13:00:00.250
END_MS = 21 * 3_600_000 + 30 * 60_000  # 21:30:00.000
WIDTH_MS = 600_000
NEEDLE = "timeout"
REGEX = "(?:[a-c][e-g][0-3]){2,}"


def hms_sql(ms: str) -> str:
    """``HH:mm:ss`` of a millisecond time of day, hour taken modulo 24."""
    s = f"((({ms}) % 86400000 + 86400000) % 86400000 // 1000)"
    return f"printf('%02d:%02d:%02d', {s} // 3600, ({s} % 3600) // 60, {s} % 60)"


def bucket_sql(tod: str, start_ms: int, width_ms: int) -> str:
    """Start of the bucket of ``tod``, anchored at ``start_ms``, non-negative remainder."""
    return f"({tod} - ((({tod} - {start_ms}) % {width_ms}) + {width_ms}) % {width_ms})"


def label_sql(bucket: str, width_ms: int) -> str:
    return f"({hms_sql(bucket)} || '-' || {hms_sql(f'{bucket} + {width_ms}')})"


# UTF-16 length: code points plus one more for each character outside the Basic Multilingual Plane.
UTF16_LENGTH_SQL = (
    "CAST(length(message) + length(regexp_replace(message, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS BIGINT)"
)

PARSED_LINES_CTE = """
text_lines AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM log_lines
),
fields AS (
  SELECT host, file_path, byte_offset, line, received_at,
    CASE WHEN rtrim(t, ' ') = '' THEN NULL ELSE split_part(t, ' ', 1) END AS time_text,
    string_split(rtrim(t, ' '), ' ')[3] AS level,
    CASE WHEN rtrim(t, ' ') = '' THEN NULL
         WHEN instr(t, ' - ') > 0 THEN substr(t, instr(t, ' - ') + 2)
         ELSE substr(t, 2) END AS message
  FROM text_lines
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
         THEN CAST(substr(time_text, 1, 2) AS BIGINT) * 3600000 + CAST(substr(time_text, 4, 2) AS BIGINT) * 60000
              + CAST(substr(time_text, 7, 2) AS BIGINT) * 1000 + CAST(substr(time_text, 10, 3) AS BIGINT)
    END AS tod_ms,
    CASE WHEN substr(message, 1, 1) = ' ' THEN substr(message, 2) ELSE message END AS body
  FROM fields
)"""

EVENT_COLS = "file_path, byte_offset, time_text, level, message, tod_ms"

SCAN_LOG_LINES_SQL = """
SELECT file_path, byte_offset,
  CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
FROM log_lines"""

STRUCTURE_LOG_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, line, time_text, level, message, tod_ms FROM parsed"""

WITH_TIME_OF_DAY_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, time_text, tod_ms FROM parsed"""

WITH_TIME_OF_DAY_FOLD_NOON_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, time_text, tod_ms,
  CASE WHEN tod_ms >= 43200000 AND tod_ms < 46800000 THEN tod_ms - 43200000 ELSE tod_ms END AS tod_ms_folded
FROM parsed"""

MALFORMED_LOG_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, line,
  CASE WHEN tod_ms IS NULL THEN 'tod_ms' WHEN level IS NULL THEN 'level' ELSE 'message' END AS reason
FROM parsed WHERE tod_ms IS NULL OR level IS NULL OR message IS NULL"""

WITH_TIME_BUCKETS_SQL = f"""WITH {PARSED_LINES_CTE},
b AS (SELECT file_path, byte_offset, tod_ms, {bucket_sql('tod_ms', START_MS, WIDTH_MS)} AS bucket_start_ms
      FROM parsed WHERE tod_ms IS NOT NULL)
SELECT file_path, byte_offset, tod_ms, bucket_start_ms, bucket_start_ms + {WIDTH_MS} AS bucket_end_ms,
  {label_sql('bucket_start_ms', WIDTH_MS)} AS interval_label
FROM b"""

MESSAGE_LENGTHS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, time_text, {UTF16_LENGTH_SQL} AS n_chars
FROM parsed
WHERE time_text IS NOT NULL AND message IS NOT NULL AND contains(lower(message), lower('{NEEDLE}'))"""

FILTER_TIME_RANGE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {EVENT_COLS} FROM parsed WHERE tod_ms > {START_MS} AND tod_ms < {END_MS}"""

FILTER_MESSAGE_CONTAINS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {EVENT_COLS} FROM parsed
WHERE message IS NOT NULL AND contains(lower(message), lower('{NEEDLE}'))"""

FILTER_LEVEL_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {EVENT_COLS} FROM parsed WHERE level = 'ERROR'"""

FILTER_MESSAGE_REGEX_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT {EVENT_COLS}, body FROM parsed
WHERE body IS NOT NULL AND regexp_matches(body, '{REGEX}')"""

LEVEL_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT level, CAST(count(*) AS BIGINT) AS n FROM parsed WHERE level IS NOT NULL GROUP BY level"""

QUALIFYING_IN_RANGE_CTE = f"""{PARSED_LINES_CTE},
q AS (SELECT * FROM parsed
      WHERE level IS NOT NULL AND message IS NOT NULL AND tod_ms > {START_MS} AND tod_ms < {END_MS}
        AND contains(lower(message), lower('{NEEDLE}')))"""

LEVEL_COUNTS_IN_RANGE_SQL = f"""WITH {QUALIFYING_IN_RANGE_CTE}
SELECT level, CAST(count(*) AS BIGINT) AS n FROM q GROUP BY level"""

ERROR_BUCKETS_CTE = f"""{QUALIFYING_IN_RANGE_CTE},
eb AS (SELECT {bucket_sql('tod_ms', START_MS, WIDTH_MS)} AS bucket_start_ms, CAST(count(*) AS BIGINT) AS n
       FROM q WHERE level = 'ERROR' GROUP BY 1),
ec AS (SELECT bucket_start_ms, {label_sql('bucket_start_ms', WIDTH_MS)} AS interval_label, n FROM eb)"""

ERROR_COUNTS_BY_INTERVAL_SQL = f"""WITH {ERROR_BUCKETS_CTE}
SELECT interval_label, n FROM ec"""

ONE_INTERVAL_PER_COUNT_SQL = f"""WITH {ERROR_BUCKETS_CTE}
SELECT n, min(interval_label) AS interval_label FROM ec GROUP BY n"""

TOP_ERROR_INTERVALS_SQL = f"""WITH {ERROR_BUCKETS_CTE}
SELECT n, min(interval_label) AS interval_label FROM ec GROUP BY n ORDER BY n DESC"""

SORT_BY_COUNT_DESC_SQL = f"""WITH {ERROR_BUCKETS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, interval_label) AS BIGINT) AS pos, n, interval_label FROM ec"""

CUMULATIVE_ERROR_COUNTS_SQL = f"""WITH {ERROR_BUCKETS_CTE}
SELECT interval_label, n, CAST(sum(n) OVER (ORDER BY bucket_start_ms) AS BIGINT) AS cum_n FROM ec"""

TOP_ERROR_INTERVALS_BY_HOST_SQL = f"""WITH {QUALIFYING_IN_RANGE_CTE},
hb AS (SELECT host, {bucket_sql('tod_ms', START_MS, WIDTH_MS)} AS b, CAST(count(*) AS BIGINT) AS n
       FROM q WHERE level = 'ERROR' GROUP BY 1, 2)
SELECT host, n, min({label_sql('b', WIDTH_MS)}) AS interval_label FROM hb GROUP BY host, n"""

CHAR_COUNTS_BY_TIMESTAMP_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT time_text, CAST(sum({UTF16_LENGTH_SQL}) AS BIGINT) AS n_chars FROM parsed
WHERE time_text IS NOT NULL AND message IS NOT NULL AND contains(lower(message), lower('{NEEDLE}'))
GROUP BY time_text"""

CHAR_COUNTS_BY_FILE_TIMESTAMP_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, time_text, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(sum({UTF16_LENGTH_SQL}) AS BIGINT) AS n_chars FROM parsed
WHERE time_text IS NOT NULL AND message IS NOT NULL AND contains(lower(message), lower('{NEEDLE}'))
GROUP BY file_path, time_text"""

LEVEL_DISTRIBUTION_BY_INTERVAL_SQL = f"""WITH {PARSED_LINES_CTE},
r AS (SELECT level, {bucket_sql('tod_ms', START_MS, WIDTH_MS)} AS b FROM parsed
      WHERE level IS NOT NULL AND body IS NOT NULL AND tod_ms > {START_MS} AND tod_ms < {END_MS}
        AND regexp_matches(body, '{REGEX}'))
SELECT {label_sql('b', WIDTH_MS)} AS interval_label, level, CAST(count(*) AS BIGINT) AS n
FROM r GROUP BY b, level"""

RANK_ERROR_INTERVALS_SQL = f"""WITH {PARSED_LINES_CTE},
r AS (SELECT {bucket_sql('tod_ms', START_MS, WIDTH_MS)} AS b, CAST(count(*) AS BIGINT) AS n FROM parsed
      WHERE level = 'ERROR' AND body IS NOT NULL AND tod_ms > {START_MS} AND tod_ms < {END_MS}
        AND regexp_matches(body, '{REGEX}')
      GROUP BY 1)
SELECT CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank, n, {label_sql('b', WIDTH_MS)} AS interval_label
FROM r"""
