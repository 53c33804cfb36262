"""DuckDB statements of the history reports' results, used as tests."""

from chatlens.operators.core_sql import CLEAN_LOG_CTE, SESSIONS_CTE

ACCOUNT_ACTIVITY_HISTORY_SQL = "WITH " + CLEAN_LOG_CTE + """,
days AS (SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT datetime::DATE AS date FROM clean)),
status AS (
  SELECT date, before, model_name, fan_id, min(datetime)::DATE = date AS is_new,
    max(datetime) >= date - INTERVAL 1 DAY AS active,
    (epoch_us(date + INTERVAL 1 DAY) - epoch_us(max(datetime))) // 86400000000 AS idle
  FROM days JOIN clean ON datetime < date + INTERVAL 1 DAY GROUP BY date, before, model_name, fan_id
)
SELECT s.date, s.model_name, count(*)::BIGINT AS known_pairs, count(*) FILTER (s.is_new)::BIGINT AS new_pairs,
  count(*) FILTER (s.active)::BIGINT AS active_pairs, count(*) FILTER (b.active AND NOT s.active)::BIGINT AS lapsed_pairs,
  avg(s.idle)::DOUBLE AS avg_idle_days
FROM status s LEFT JOIN status b ON b.date = s.before AND b.model_name = s.model_name AND b.fan_id = s.fan_id
GROUP BY s.date, s.model_name"""

CHURN_WARNING_SIGNS_SQL = "WITH " + SESSIONS_CTE + """,
answers AS (
  SELECT *, max(session_seq) OVER (PARTITION BY fan_id, model_name) AS last_seq,
    CASE WHEN fan_message IS NOT NULL AND NOT new_session AND lag(chatter_message IS NOT NULL) OVER
      (PARTITION BY fan_id, model_name ORDER BY datetime, seq) THEN gap_us / 60000000.0 END AS delay
  FROM labelled
),
pairs AS (
  SELECT fan_id, model_name,
    avg(length(fan_message)) FILTER (session_seq = last_seq) AS chars_last,
    avg(length(fan_message)) FILTER (session_seq < last_seq) AS chars_before,
    avg(delay) FILTER (session_seq = last_seq) AS delay_last,
    avg(delay) FILTER (session_seq < last_seq) AS delay_before, max(datetime) AS latest
  FROM answers WHERE last_seq > 1 GROUP BY fan_id, model_name
)
SELECT fan_id, model_name, chars_last, chars_before, delay_last, delay_before,
  coalesce(chars_last < chars_before, false) AS shorter, coalesce(delay_last > delay_before, false) AS slower,
  ((epoch_us((SELECT max(datetime) FROM clean)) - epoch_us(latest)) // 86400000000)::BIGINT AS idle_days
FROM pairs"""

SESSION_CONTAMINATION_CHECK_SQL = (
    "WITH " + CLEAN_LOG_CTE + ",\n"
    + CLEAN_LOG_CTE.replace("raw", "moved_raw").replace("clean AS", "moved AS").replace("chat_log", "migrated_log")
    + """,
gaps AS (
  SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY fan_model_id ORDER BY datetime) AS gap_us
  FROM (SELECT * FROM clean UNION ALL SELECT * FROM moved)
),
labelled AS (
  SELECT *, sum(CASE WHEN gap_us > 14400000000 THEN 1 ELSE 0 END) OVER
    (PARTITION BY fan_model_id ORDER BY datetime RANGE UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT fan_model_id, min(datetime) AS session_start, max(datetime) AS session_end,
  count(DISTINCT (fan_id, model_name))::BIGINT AS pairs, count(*)::BIGINT AS messages,
  sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue
FROM labelled GROUP BY fan_model_id, session HAVING count(DISTINCT (fan_id, model_name)) > 1"""
)
