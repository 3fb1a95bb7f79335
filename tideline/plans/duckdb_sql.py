"""DuckDB statements stating what the batch queries return.

They run over the stored tables registered as views under their own names
and serve as independent checks of the Spark plans: the same definitions,
written directly in SQL with window functions and plain aggregates. Each
constant is named for the query whose result it states.
"""

from __future__ import annotations


def _fields(col: str, sep: str) -> str:
    """Fields split at every ``sep`` with trailing empty ones dropped."""
    return (
        f"(CASE WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, '{sep}'), '{sep}') END)"
    )


def _number(text: str, sql_type: str) -> str:
    """Strict decimal integer: optional sign and ASCII digits only."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {sql_type}) END)"


def _trim(text: str) -> str:
    """Remove leading and trailing characters up to U+0020."""
    return f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_DAY = "CAST(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS VARCHAR)"

# Behaviour lines with typed fields and the reason a line is rejected.
_BEHAVIOR = f"""
behavior_split AS (
  SELECT seq, file, value, {_fields('value', ',')} AS f FROM behavior_lines
),
behavior_parsed AS (
  SELECT seq, file, value, len(f) AS n_fields,
         {_number('f[1]', 'BIGINT')} AS user_id,
         {_number('f[2]', 'BIGINT')} AS item_id,
         {_number('f[3]', 'INTEGER')} AS category_id,
         f[4] AS behavior,
         {_number('f[5]', 'BIGINT')} AS ts
  FROM behavior_split
),
behavior AS (
  SELECT *, CASE WHEN n_fields < 5 THEN 'fields'
                 WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR ts IS NULL THEN 'number'
            END AS reason
  FROM behavior_parsed
),
page_views AS (
  SELECT seq, file, value FROM behavior WHERE n_fields >= 5 AND lower(behavior) = 'pv'
),
valid_page_views AS (
  SELECT seq, user_id, ts FROM behavior WHERE reason IS NULL AND lower(behavior) = 'pv'
),
dated_page_views AS (
  SELECT seq, user_id, ts, {_DAY} AS day FROM valid_page_views WHERE ts BETWEEN 0 AND 253402300799
)"""

INGEST_BEHAVIOR = f"""WITH {_BEHAVIOR}
SELECT seq, user_id, item_id, category_id, behavior, ts FROM behavior WHERE reason IS NULL"""

BEHAVIOR_QUARANTINE = f"""WITH {_BEHAVIOR}
SELECT seq, file, value, reason FROM behavior WHERE reason IS NOT NULL"""

PAGE_VIEW_LINES = f"""WITH {_BEHAVIOR}
SELECT seq, file, value FROM page_views"""

PV_TOTAL = f"""WITH {_BEHAVIOR}
SELECT count(*) AS pv FROM page_views"""

PV_RUNNING = f"""WITH {_BEHAVIOR}
SELECT seq, row_number() OVER (ORDER BY seq) AS pv FROM page_views"""

PV_RUNNING_PER_USER = f"""WITH {_BEHAVIOR}
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS pv FROM valid_page_views"""

PV_PER_USER = f"""WITH {_BEHAVIOR}
SELECT user_id, count(*) AS pv FROM valid_page_views GROUP BY user_id"""

FIRST_VISITS = f"""WITH {_BEHAVIOR}
SELECT user_id, day, min(seq) AS first_seq, arg_min(ts, seq) AS ts FROM dated_page_views GROUP BY user_id, day"""

UV_DAILY = f"""WITH {_BEHAVIOR}
SELECT day, count(DISTINCT user_id) AS uv FROM dated_page_views GROUP BY day"""

PV_UV_DAILY_REPORT = f"""WITH {_BEHAVIOR}
SELECT day, count(*) AS pv, count(DISTINCT user_id) AS uv FROM dated_page_views GROUP BY day"""

_DATED_ACTIONS = f"""{_BEHAVIOR},
actions AS (SELECT * FROM behavior WHERE reason IS NULL AND ts BETWEEN 0 AND 253402300799)"""

USER_VISITS = f"""WITH {_DATED_ACTIONS},
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER by_time > 1800, true) AS starts FROM actions
  WINDOW by_time AS (PARTITION BY user_id ORDER BY ts, seq)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS actions,
       count(*) FILTER (WHERE lower(behavior) = 'pv') AS page_views,
       count(*) FILTER (WHERE lower(behavior) = 'buy') AS purchases
FROM numbered GROUP BY user_id, visit"""

HOT_ITEMS = f"""WITH {_DATED_ACTIONS},
ends AS (
  SELECT item_id, unnest(range(ts // 300 * 300 + 300, ts + 3601, 300)) AS window_end FROM actions WHERE lower(behavior) = 'pv'
),
counted AS (SELECT window_end, item_id, count(*) AS views FROM ends GROUP BY window_end, item_id)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS INTEGER) AS rank, item_id, views
FROM counted QUALIFY rank <= 5"""

# Ad-click lines with typed fields and the reason a line is rejected.
_AD_CLICKS = f"""
ad_split AS (
  SELECT seq, file, value, {_fields('value', ',')} AS f FROM ad_click_lines
),
ad_parsed AS (
  SELECT seq, file, value, len(f) AS n_fields,
         {_number('f[1]', 'BIGINT')} AS user_id,
         {_number('f[2]', 'BIGINT')} AS ad_id,
         f[3] AS province, f[4] AS city,
         {_number('f[5]', 'BIGINT')} AS ts
  FROM ad_split
),
ad_clicks AS (
  SELECT *, CASE WHEN n_fields <> 5 THEN 'fields' WHEN ad_id IS NULL THEN 'ad_id' END AS reason
  FROM ad_parsed
)"""

INGEST_AD_CLICKS = f"""WITH {_AD_CLICKS}
SELECT seq, user_id, ad_id, province, city, ts FROM ad_clicks WHERE reason IS NULL"""

AD_CLICK_QUARANTINE = f"""WITH {_AD_CLICKS}
SELECT seq, file, value, reason FROM ad_clicks WHERE reason IS NOT NULL"""

AD_CLICKS_BY_PROVINCE = f"""WITH {_AD_CLICKS}
SELECT ad_id, province, count(*) AS clicks FROM ad_clicks WHERE reason IS NULL GROUP BY ad_id, province"""

AD_CLICK_COUNT_LINES = f"""WITH {_AD_CLICKS}
SELECT '(' || ad_id || ':' || province || ',' || count(*) || ')' AS line
FROM ad_clicks WHERE reason IS NULL GROUP BY ad_id, province"""

AD_CLICKS_TIME_BOUNDED = f"""WITH {_AD_CLICKS}
SELECT ad_id, province, count(*) AS clicks FROM ad_clicks
WHERE reason IS NULL AND ts >= 1717545600 AND ts < 1717632000 GROUP BY ad_id, province"""

AD_CLICKS_IN_TIME = f"""WITH {_AD_CLICKS},
dated AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS newest
  FROM ad_clicks WHERE reason IS NULL AND ts BETWEEN 0 AND 253402300799
)
SELECT ad_id, province, count(*) AS clicks FROM dated WHERE ts >= newest - 3600 GROUP BY ad_id, province"""

AD_PURCHASE_REPORT = f"""WITH {_AD_CLICKS},{_DATED_ACTIONS},
clicks AS (
  SELECT seq, user_id, ad_id, ts FROM ad_clicks WHERE reason IS NULL AND user_id IS NOT NULL AND ts BETWEEN 0 AND 253402300799
),
credited AS (
  SELECT a.seq, a.user_id, arg_max(c.ad_id, (c.ts, c.seq)) AS ad_id
  FROM actions a JOIN clicks c ON c.user_id = a.user_id AND c.ts BETWEEN a.ts - 86400 AND a.ts
  WHERE lower(a.behavior) = 'buy' GROUP BY a.seq, a.user_id
),
per_ad AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id) LEFT JOIN per_ad USING (ad_id)"""

LOG_INTAKE = f"""WITH {_AD_CLICKS},{_BEHAVIOR},
both_logs AS (
  SELECT 'behavior' AS log, file, reason, ts FROM behavior UNION ALL SELECT 'ad_click', file, reason, ts FROM ad_clicks
)
SELECT log, file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(reason) AS rejected,
       min(ts) FILTER (WHERE reason IS NULL) AS first_ts, max(ts) FILTER (WHERE reason IS NULL) AS last_ts
FROM both_logs GROUP BY log, file"""

# Sensor log lines with typed fields and the reason a line is rejected.
_SENSOR_LINES = f"""
sensor_split AS (
  SELECT seq, file, value, {_fields('value', ',')} AS f FROM sensor_lines
),
sensor_parsed AS (
  SELECT seq, file, value, len(f) = 3 AS three,
         CASE WHEN len(f) = 3 THEN {_trim('f[1]')} END AS id,
         CASE WHEN len(f) = 3 THEN {_number("regexp_replace(" + _trim('f[2]') + ", 'L$', '')", 'BIGINT')} END AS ts,
         CASE WHEN len(f) = 3 THEN {_number(_trim('f[3]'), 'INTEGER')} END AS vc
  FROM sensor_split
),
sensor AS (
  SELECT *, CASE WHEN NOT three THEN 'fields' WHEN ts IS NULL THEN 'ts' WHEN vc IS NULL THEN 'vc' END AS reason
  FROM sensor_parsed
)"""

INGEST_SENSOR_KEEP = f"""WITH {_SENSOR_LINES}
SELECT seq, id, ts, vc FROM sensor"""

INGEST_SENSOR_DROP = f"""WITH {_SENSOR_LINES}
SELECT seq, id, ts, vc FROM sensor WHERE reason IS NULL"""

SENSOR_LINE_QUARANTINE = f"""WITH {_SENSOR_LINES}
SELECT seq, file, value, reason FROM sensor WHERE reason IS NOT NULL"""

SENSOR_FILE_PEAK = f"""WITH {_SENSOR_LINES}
SELECT id, arg_max(seq, (vc, seq)) AS seq, arg_max(ts, (vc, seq)) AS ts, max(vc) AS vc
FROM sensor WHERE reason IS NULL GROUP BY id"""

SENSOR_PEAK = """
SELECT id, arg_max(seq, (vc, seq)) AS seq, arg_max(ts, (vc, seq)) AS ts, max(vc) AS vc
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id"""

SENSOR_PEAK_RUNNING = """
WITH peaks AS (
  SELECT seq, id,
         max((vc, seq, ts)) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS peak
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT seq, id, peak[2] AS peak_seq, peak[3] AS ts, peak[1] AS vc FROM peaks"""

SENSOR_LATEST = """
SELECT id, seq, ts, vc FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"""

_READING_JSON = """'{"id":' || to_json(id) || ',"ts":' || ts || ',"vc":' || coalesce(CAST(vc AS VARCHAR), 'null') || '}'"""

SENSOR_JSON = f"""SELECT seq, {_READING_JSON} AS json FROM sensor_readings"""

SENSOR_TEXT_LINES = """
SELECT seq, id || ' ' || ts || ' ' || coalesce(CAST(vc AS VARCHAR), 'null') AS line FROM sensor_readings"""

SENSOR_TOPIC_MESSAGES = f"""SELECT seq, CAST(NULL AS BLOB) AS key, {_READING_JSON} AS value FROM sensor_readings"""

SENSOR_HASH_ENTRIES = f"""
WITH latest AS (
  SELECT id, ts, vc FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT 'watersensor' AS hash, id AS field, {_READING_JSON} AS value FROM latest"""

SENSOR_STORE_UPSERT = """
WITH latest AS (
  SELECT id, CAST(arg_max(vc, seq) AS BIGINT) AS vc, CAST(arg_max(ts, seq) AS VARCHAR) AS ts
  FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id
)
SELECT id, vc, ts FROM sensor_store s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
UNION ALL
SELECT id, vc, ts FROM latest"""

# Word tokens of text lines: split at U+0020, trailing empty pieces dropped.
_TOKENS = f"""
token_lists AS (
  SELECT seq, {_fields('value', ' ')} AS t FROM text_lines
),
tokens AS (
  SELECT seq, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word FROM token_lists
)"""

TOKENS = f"""WITH {_TOKENS}
SELECT seq, pos, word FROM tokens"""

WORD_COUNT = f"""WITH {_TOKENS}
SELECT word, count(*) AS n FROM tokens GROUP BY word"""

WORD_COUNT_RUNNING = f"""WITH {_TOKENS}
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS n
FROM tokens"""

FIRST_SEEN_WORDS = f"""WITH {_TOKENS}
SELECT word, arg_min(seq, (seq, pos)) AS seq, arg_min(pos, (seq, pos)) AS pos FROM tokens GROUP BY word"""

_TOPIC_LINES = """
first_lines AS (SELECT value FROM messages WHERE topic = 'lines-first' AND value IS NOT NULL),
second_lines AS (SELECT value FROM messages WHERE topic = 'lines-second' AND value IS NOT NULL)"""

UNION_LINES = f"""WITH {_TOPIC_LINES}
SELECT value FROM first_lines UNION ALL SELECT value FROM second_lines"""

TAGGED_MERGE = f"""WITH {_TOPIC_LINES}
SELECT value || '----first' AS value FROM first_lines
UNION ALL SELECT value || '----second' AS value FROM second_lines"""

FAN_OUT = f"""WITH {_TOPIC_LINES}
SELECT 'merged' AS output, value || '----first' AS value FROM first_lines
UNION ALL SELECT 'merged', value || '----second' FROM second_lines
UNION ALL SELECT 'first', value FROM first_lines
UNION ALL SELECT 'second', value FROM second_lines"""

TOPIC_VALUES = """
SELECT kafka_partition, kafka_offset, value FROM messages WHERE topic = 'lines-first' AND value IS NOT NULL"""

_TOPIC_TOKENS = """
topic_token_lists AS (
  SELECT topic, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM messages WHERE value IS NOT NULL
),
topic_tokens AS (SELECT topic, unnest(t) AS word FROM topic_token_lists)"""

TOPIC_WORD_COUNT = f"""WITH {_TOPIC_TOKENS}
SELECT word, count(*) AS n FROM topic_tokens WHERE topic = 'lines-first' GROUP BY word"""

UNION_WORD_COUNT = f"""WITH {_TOPIC_TOKENS}
SELECT word, count(*) AS n FROM topic_tokens WHERE topic IN ('lines-first', 'lines-second') GROUP BY word"""

SENSOR_TOPIC_TO_STORE = """
WITH parsed AS (
  SELECT regexp_extract(value, '^\\{"id":"([^"\\\\]*)","ts":(-?[0-9]+),"vc":(-?[0-9]+)\\}$', ['id', 'ts', 'vc']) AS r
  FROM messages WHERE topic = 'sensor-readings'
),
versions AS (
  SELECT r.id AS id, CAST(r.ts AS BIGINT) AS taken, CAST(r.vc AS BIGINT) AS vc, r.ts AS ts, false AS stored FROM parsed WHERE r.ts <> ''
  UNION ALL
  SELECT id, try_cast(ts AS BIGINT), vc, ts, true FROM sensor_store_large
)
SELECT id, vc, ts FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY taken DESC NULLS LAST, vc DESC, stored DESC) = 1"""
