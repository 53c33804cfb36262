"""DuckDB statements of the report queries' results, used as tests.

They build on the cleaning, session and stage statements of
:mod:`chatlens.operators.core_sql`.
"""

from chatlens.operators.core_sql import FEATURES_CTE, STAGES_CTE, WS, CLEAN_LOG_CTE, SESSIONS_CTE

CLEANING_COUNTS_SQL = rf"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY seq) AS copy_no FROM chat_log
),
ruled AS (
  SELECT CASE
    WHEN copy_no > 1 THEN 'repeated_seq'
    WHEN fan_id IS NULL THEN 'null_fan_id'
    WHEN regexp_replace(fan_id, '^{WS}+|{WS}+$', '', 'g') = '!' THEN 'junk_fan_id'
    WHEN model_name IS NULL THEN 'null_model_name'
    WHEN datetime IS NULL THEN 'null_datetime'
    WHEN contains(fan_message, 'System:') THEN 'system_message'
    WHEN fan_message IS NULL AND chatter_message IS NULL THEN 'empty_texts'
    ELSE 'kept' END AS rule
  FROM numbered
),
rules(rule) AS (VALUES ('repeated_seq'), ('null_fan_id'), ('junk_fan_id'), ('null_model_name'),
  ('null_datetime'), ('system_message'), ('empty_texts'), ('kept'))
SELECT r.rule, (SELECT count(*) FROM ruled x WHERE x.rule = r.rule)::BIGINT AS rows FROM rules r"""

SESSION_COUNTS_SQL = "WITH " + FEATURES_CTE + """
SELECT (SELECT count(*) FROM clean)::BIGINT AS messages, (SELECT count(*) FROM agg)::BIGINT AS sessions,
  (SELECT count(*) FROM (SELECT DISTINCT fan_id, model_name FROM clean))::BIGINT AS pairs,
  (SELECT count(DISTINCT fan_id) FROM clean)::BIGINT AS fans,
  (SELECT count(*) FROM (SELECT fan_id FROM clean GROUP BY fan_id HAVING count(DISTINCT model_name) > 1))::BIGINT
    AS multi_account_fans"""

PAIR_KEY_COLLISIONS_SQL = """
SELECT fan_id || '_' || model_name AS fan_model_id, count(DISTINCT (fan_id, model_name))::BIGINT AS pairs,
  count(DISTINCT seq)::BIGINT AS rows
FROM chat_log WHERE fan_id IS NOT NULL AND model_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (fan_id, model_name)) > 1"""

PAIR_TOTALS_CTE = FEATURES_CTE + """,
pair_totals AS (
  SELECT fan_id || '_' || model_name AS fan_model_id, fan_id, model_name, count(*)::BIGINT AS sessions,
    sum(total_revenue)::DECIMAL(38,2) AS total_revenue, sum(num_purchases)::BIGINT AS total_purchases,
    sum(message_count)::BIGINT AS total_messages, sum(duration_hours) AS total_hours,
    max(conversation_end) AS last_active
  FROM features GROUP BY fan_id, model_name
)"""

PAIR_TOTALS_SQL = "WITH " + PAIR_TOTALS_CTE + "\nSELECT * FROM pair_totals"

FAN_TOTALS_CTE = FEATURES_CTE + """,
fan_totals AS (
  SELECT c.fan_id, count(DISTINCT model_name)::BIGINT AS accounts, count(*)::BIGINT AS messages,
    (SELECT count(*) FROM agg a WHERE a.fan_id = c.fan_id)::BIGINT AS sessions,
    sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue, sum(purchased)::BIGINT AS purchases,
    min(datetime) AS first_seen, max(datetime) AS last_seen
  FROM clean c GROUP BY c.fan_id
)"""

FAN_TOTALS_SQL = "WITH " + FAN_TOTALS_CTE + "\nSELECT * FROM fan_totals"

FAN_ACCOUNT_DISTRIBUTION_SQL = "WITH " + FAN_TOTALS_CTE + """
SELECT accounts, count(*)::BIGINT AS fans, count(*) / (SELECT count(*) FROM fan_totals) AS share,
  sum(revenue)::DECIMAL(38,2) AS revenue
FROM fan_totals GROUP BY accounts"""

MODEL_HOURLY_ACTIVITY_SQL = "WITH " + CLEAN_LOG_CTE + """,
h AS (
  SELECT model_name, hour(datetime)::INT AS hour, count(fan_message)::BIGINT AS fan_messages,
    count(*) FILTER (WHERE purchased > 0)::BIGINT AS purchases, sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue
  FROM clean GROUP BY model_name, hour(datetime)
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY fan_messages DESC, hour) = 1 AS best_hour FROM h"""

ACCOUNT_OVERLAP_SQL = "WITH " + CLEAN_LOG_CTE + """,
p AS (SELECT fan_id, model_name, sum(coalesce(revenue, 0)) AS rev FROM clean GROUP BY fan_id, model_name)
SELECT a.model_name AS account_a, b.model_name AS account_b, count(*)::BIGINT AS shared_fans,
  sum(a.rev)::DECIMAL(38,2) AS revenue_a, sum(b.rev)::DECIMAL(38,2) AS revenue_b
FROM p a JOIN p b ON a.fan_id = b.fan_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name"""

DAILY_REVENUE_ROLLUP_SQL = "WITH " + CLEAN_LOG_CTE + """,
d AS (SELECT *, CAST(datetime AS DATE) AS day FROM clean)
SELECT 'day' AS level, model_name, day, sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue,
  count(*) FILTER (WHERE purchased > 0)::BIGINT AS purchases, count(*)::BIGINT AS messages,
  count(DISTINCT fan_id)::BIGINT AS pairs
FROM d GROUP BY model_name, day
UNION ALL
SELECT 'account', model_name, NULL, sum(coalesce(revenue, 0))::DECIMAL(38,2),
  count(*) FILTER (WHERE purchased > 0)::BIGINT, count(*)::BIGINT, count(DISTINCT fan_id)::BIGINT
FROM d GROUP BY model_name
UNION ALL
SELECT 'total', NULL, NULL, sum(coalesce(revenue, 0))::DECIMAL(38,2),
  count(*) FILTER (WHERE purchased > 0)::BIGINT, count(*)::BIGINT, count(DISTINCT (fan_id, model_name))::BIGINT
FROM d"""

ROLLING_REVENUE_7D_SQL = "WITH " + CLEAN_LOG_CTE + """,
d AS (
  SELECT model_name, CAST(datetime AS DATE) AS day, sum(coalesce(revenue, 0)) AS r,
    count(*) FILTER (WHERE purchased > 0) AS p
  FROM clean GROUP BY model_name, CAST(datetime AS DATE)
)
SELECT a.model_name, a.day, min(a.r)::DECIMAL(38,2) AS revenue, sum(b.r)::DECIMAL(38,2) AS revenue_7d,
  sum(b.p)::BIGINT AS purchases_7d
FROM d a JOIN d b ON a.model_name = b.model_name AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.model_name, a.day"""

REVENUE_COHORTS_SQL = "WITH " + CLEAN_LOG_CTE + """,
w AS (SELECT *, CAST(date_trunc('week', datetime) AS DATE) AS week FROM clean),
c AS (SELECT fan_id, model_name, min(week) AS cohort_week FROM w GROUP BY fan_id, model_name),
sizes AS (SELECT cohort_week, count(*) AS n FROM c GROUP BY cohort_week)
SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::INT AS week_offset, min(s.n)::BIGINT AS cohort_pairs,
  count(DISTINCT (w.fan_id, w.model_name))::BIGINT AS active_pairs, sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue
FROM w JOIN c USING (fan_id, model_name) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, week_offset"""

OFFER_CONVERSION_SQL = "WITH " + CLEAN_LOG_CTE + """
SELECT model_name, price, count(*)::BIGINT AS offers, count(*) FILTER (WHERE purchased > 0)::BIGINT AS paid,
  count(*) FILTER (WHERE purchased > 0) / count(*) AS conversion, sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue
FROM clean WHERE price > 0 GROUP BY model_name, price"""

PURCHASE_TRIGGERS_SQL = "WITH " + CLEAN_LOG_CTE + """,
o AS (SELECT *, row_number() OVER (PARTITION BY fan_id, model_name ORDER BY datetime, seq) AS pos FROM clean)
SELECT p.seq AS purchase_seq, (p.pos - e.pos)::INT AS steps_back, p.fan_id, p.model_name, e.seq AS prev_seq,
  e.chatter_message, e.fan_message, e.price
FROM o p JOIN o e ON p.fan_id = e.fan_id AND p.model_name = e.model_name AND e.pos BETWEEN p.pos - 3 AND p.pos - 1
WHERE p.purchased > 0"""

EARLY_HIGH_VALUE_PAIRS_SQL = "WITH " + CLEAN_LOG_CTE + """,
s AS (SELECT fan_id, model_name, min(datetime) AS first_message FROM clean GROUP BY fan_id, model_name),
e AS (
  SELECT s.fan_id, s.model_name, s.first_message, sum(coalesce(revenue, 0))::DECIMAL(38,2) AS early_revenue,
    count(*) FILTER (WHERE purchased > 0)::BIGINT AS early_purchases
  FROM clean c JOIN s USING (fan_id, model_name)
  WHERE c.datetime < s.first_message + INTERVAL 7 DAY
  GROUP BY s.fan_id, s.model_name, s.first_message
)
SELECT row_number() OVER (ORDER BY early_revenue DESC, fan_id, model_name)::INT AS rank, *
FROM e ORDER BY rank LIMIT 100"""

PURCHASE_SPAN_DAYS_SQL = "WITH " + FEATURES_CTE + """,
spans AS (
  SELECT fan_id, model_name, session_seq, count(*) FILTER (WHERE purchased > 0)::BIGINT AS purchases,
    min(datetime) FILTER (WHERE purchased > 0) AS first_purchase, max(datetime) FILTER (WHERE purchased > 0) AS last_purchase
  FROM labelled GROUP BY fan_id, model_name, session_seq
),
ids AS (
  SELECT fan_id || '_' || model_name || '_conv_' ||
    CAST(row_number() OVER (ORDER BY fan_id, model_name, conversation_start) AS VARCHAR) AS conversation_id,
    fan_id, model_name, session_seq
  FROM agg
)
SELECT conversation_id, purchases, first_purchase, last_purchase,
  (epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000.0 AS span_days
FROM ids JOIN spans USING (fan_id, model_name, session_seq)"""

CHURN_LABELS_SQL = "WITH " + SESSIONS_CTE + """,
cut AS (SELECT max(datetime) - INTERVAL 30 DAY AS c FROM clean),
b AS (SELECT l.* FROM labelled l, cut WHERE l.datetime < cut.c)
SELECT b.fan_id, b.model_name, count(*)::BIGINT AS messages, count(fan_message)::BIGINT AS fan_messages,
  count(*) FILTER (WHERE new_session)::BIGINT AS sessions, sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue,
  sum(purchased)::BIGINT AS purchases,
  ((epoch_us(min(cut.c)) - epoch_us(max(b.datetime))) // 86400000000)::BIGINT AS days_idle,
  NOT EXISTS (SELECT 1 FROM clean x, cut WHERE x.fan_id = b.fan_id AND x.model_name = b.model_name
    AND x.datetime >= cut.c) AS churned
FROM b, cut GROUP BY b.fan_id, b.model_name"""

EXPERIMENT_METRICS_SQL = "WITH " + FEATURES_CTE + """,
pp AS (
  SELECT fan_id, model_name, CASE WHEN length(fan_id || '_' || model_name) % 2 = 1 THEN 'B' ELSE 'A' END AS arm,
    sum(total_revenue) AS rev, bool_or(num_purchases > 0) AS bought, bool_or(is_active) AS active
  FROM features GROUP BY fan_id, model_name
),
ttf AS (
  SELECT CASE WHEN length(fan_id || '_' || model_name) % 2 = 1 THEN 'B' ELSE 'A' END AS arm,
    avg(time_to_first_purchase_hours) AS h
  FROM features GROUP BY 1
),
pr AS (
  SELECT CASE WHEN length(fan_id || '_' || model_name) % 2 = 1 THEN 'B' ELSE 'A' END AS arm,
    avg(price::DOUBLE) AS p
  FROM clean WHERE purchased > 0 AND price > 0 GROUP BY 1
)
SELECT pp.arm, count(*)::BIGINT AS pairs, avg(rev::DOUBLE) AS avg_revenue_per_pair, avg(bought::INT) AS conversion,
  min(ttf.h) AS avg_hours_to_first_purchase, min(pr.p) AS avg_price_per_purchase, avg((NOT active)::INT) AS churn_rate
FROM pp LEFT JOIN ttf USING (arm) LEFT JOIN pr USING (arm) GROUP BY pp.arm"""

CLUSTER_CTE = (
    STAGES_CTE
    + FEATURES_CTE[len(CLEAN_LOG_CTE):]
    + PAIR_TOTALS_CTE[len(FEATURES_CTE):]
    + """,
clustered AS (SELECT *, (length(text) % 5)::INT AS cluster_id FROM stages),
stopw AS (SELECT DISTINCT lower(regexp_replace(word, '^{ws}+|{ws}+$', '', 'g')) AS word FROM stop_words)""".replace("{ws}", WS)
)

STAGE_METRICS_SQL = "WITH " + STAGES_CTE + """
SELECT s.stage, count(*)::BIGINT AS stages, count(DISTINCT (fan_id, model_name))::BIGINT AS pairs,
  avg(length(text)) AS avg_chars, min(m.revenue) AS revenue, min(m.paid_rows) AS paid_rows, min(m.offers) AS offers
FROM stages s JOIN (
  SELECT stage, sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue,
    count(*) FILTER (WHERE purchased > 0)::BIGINT AS paid_rows, count(*) FILTER (WHERE price > 0)::BIGINT AS offers
  FROM staged GROUP BY stage) m USING (stage)
GROUP BY s.stage"""

CLUSTER_SUMMARY_SQL = "WITH " + CLUSTER_CTE + """
SELECT cluster_id, count(*)::BIGINT AS stages, count(DISTINCT (fan_id, model_name))::BIGINT AS pairs,
  avg(total_revenue)::DOUBLE AS avg_revenue, avg(total_purchases::DOUBLE) AS avg_purchases,
  avg(total_messages::DOUBLE) AS avg_messages, avg(total_hours) AS avg_hours
FROM clustered JOIN pair_totals USING (fan_id, model_name) GROUP BY cluster_id"""

CLUSTER_VALUE_CTE = CLUSTER_CTE + """,
cp AS (SELECT DISTINCT cluster_id, fan_id, model_name FROM clustered),
cv AS (
  SELECT cluster_id, count(*)::BIGINT AS pairs, sum(total_revenue)::DECIMAL(38,2) AS total_revenue
  FROM cp JOIN pair_totals USING (fan_id, model_name) GROUP BY cluster_id
),
w AS (SELECT sum(total_revenue) AS w FROM clustered JOIN pair_totals USING (fan_id, model_name)),
cluster_value AS (
  SELECT cluster_id, pairs, total_revenue, total_revenue::DOUBLE / pairs AS avg_revenue_per_pair,
    100.0 * total_revenue::DOUBLE / (SELECT w FROM w)::DOUBLE AS share_pct,
    CASE WHEN (SELECT sum(total_revenue) FROM cv) <> 0
      THEN 100.0 * total_revenue::DOUBLE / (SELECT sum(total_revenue) FROM cv)::DOUBLE END AS share_normalized_pct
  FROM cv
)"""

CLUSTER_VALUE_SQL = "WITH " + CLUSTER_VALUE_CTE + "\nSELECT * FROM cluster_value"

CLUSTER_RANKING_SQL = "WITH " + CLUSTER_VALUE_CTE + """
SELECT v.cluster_id, rank() OVER (ORDER BY avg_revenue_per_pair DESC)::INT AS rank, n.cluster_name,
  avg_revenue_per_pair, total_revenue
FROM cluster_value v LEFT JOIN cluster_names n USING (cluster_id)"""

CLUSTER_TOP_WORDS_SQL = "WITH " + CLUSTER_CTE + """,
toks AS (SELECT cluster_id, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM clustered),
counts AS (
  SELECT cluster_id, word, count(*)::BIGINT AS occurrences FROM toks
  WHERE word NOT IN (SELECT word FROM stopw) GROUP BY cluster_id, word
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY occurrences DESC, word)::INT AS rank FROM counts)
SELECT cluster_id, rank, word, occurrences FROM ranked WHERE rank <= 10"""

CLUSTER_STAGE_MIX_SQL = "WITH " + CLUSTER_CTE + """,
m AS (SELECT cluster_id, stage, count(*)::BIGINT AS stages FROM clustered GROUP BY cluster_id, stage)
SELECT cluster_id, stage, stages, stages / sum(stages) OVER (PARTITION BY cluster_id) AS share FROM m"""

CLUSTER_ENGAGEMENT_HOURS_SQL = "WITH " + CLUSTER_CTE + """,
placed AS (
  SELECT c.cluster_id, hour(f.conversation_start)::INT AS hour, f.total_revenue
  FROM features f JOIN clustered c ON c.fan_id = f.fan_id AND c.model_name = f.model_name
    AND f.conversation_start BETWEEN c.start_time AND c.end_time
),
h AS (SELECT cluster_id, hour, count(*)::BIGINT AS sessions, sum(total_revenue)::DECIMAL(38,2) AS revenue
  FROM placed GROUP BY cluster_id, hour)
SELECT *, sessions / sum(sessions) OVER (PARTITION BY cluster_id) AS share FROM h"""

CLUSTER_PRICE_POINTS_SQL = "WITH " + CLUSTER_CTE + """
SELECT c.cluster_id, s.price, count(*)::BIGINT AS offers, count(*) FILTER (WHERE s.purchased > 0)::BIGINT AS paid,
  count(*) FILTER (WHERE s.purchased > 0) / count(*) AS conversion,
  coalesce(sum(coalesce(s.revenue, 0)) FILTER (WHERE s.purchased > 0), 0)::DECIMAL(38,2) AS revenue
FROM staged s JOIN clustered c USING (fan_id, model_name, stage)
WHERE s.price > 0 GROUP BY c.cluster_id, s.price"""

STAGE_PROFILE_FEATURES_SQL = "WITH " + STAGES_CTE + """,
pf AS (
  SELECT fan_model_id,
    avg(CASE WHEN NOT isnan(profile_feature1) THEN profile_feature1 END) AS f1,
    avg(CASE WHEN NOT isnan(profile_feature2) THEN profile_feature2 END) AS f2
  FROM profile_features GROUP BY fan_model_id
)
SELECT fan_id, model_name, stage, fan_model_id, coalesce(f1, 0.0) AS profile_feature1, coalesce(f2, 0.0) AS profile_feature2
FROM stages LEFT JOIN pf USING (fan_model_id)"""

FEED_INGEST_CTE = rf"""
fp AS (
  SELECT *, regexp_replace(sent_at, '^{WS}+|{WS}+$', '', 'g') AS t FROM chat_feed
),
fparsed AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
      THEN try_strptime(replace(t, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_full_match(t, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}') THEN try_strptime(t, '%d/%m/%Y %H:%M')
  END AS sent
  FROM fp
),
ingested AS (
  SELECT seq, fan_id, model_name, sent AS datetime, fan_message, chatter_message,
    round(TRY_CAST(price AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS price,
    purchased::INT AS purchased,
    round(TRY_CAST(revenue AS DECIMAL(38,10)), 2)::DECIMAL(18,2) AS revenue
  FROM fparsed WHERE sent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at DESC, delivery_id DESC) = 1
)"""

CHAT_FEED_INGEST_SQL = "WITH " + FEED_INGEST_CTE + "\nSELECT * FROM ingested"

CHAT_LOG_MERGE_SQL = "WITH " + FEED_INGEST_CTE + """
SELECT * FROM (SELECT DISTINCT * FROM chat_log) b WHERE seq NOT IN (SELECT seq FROM ingested)
UNION ALL SELECT * FROM ingested"""

CHUNK_OUTCOMES_SQL = """
SELECT fan_model_id, chunk_index, max(attempt)::INT AS attempts, count(response) > 0 AS succeeded,
  CASE WHEN count(response) = 0
    THEN (list(error ORDER BY attempt DESC, responded_at DESC, response_id DESC))[1] END AS final_error,
  min(responded_at) AS first_at, max(responded_at) AS last_at
FROM llm_responses GROUP BY fan_model_id, chunk_index"""

TOKEN_COST_REPORT_SQL = """
SELECT CAST(responded_at AS DATE) AS day, count(*)::BIGINT AS requests, count(error)::BIGINT AS failed,
  count(*) FILTER (WHERE attempt > 1)::BIGINT AS retries, coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
  coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens, count(DISTINCT fan_model_id)::BIGINT AS pairs
FROM llm_responses GROUP BY 1"""

INCREMENTAL_CONVERSATION_FEATURES_SQL = "WITH " + FEED_INGEST_CTE + """,
merged AS (
  SELECT * FROM (SELECT DISTINCT * FROM chat_log) b WHERE seq NOT IN (SELECT seq FROM ingested)
  UNION ALL SELECT * FROM ingested
),
""" + FEATURES_CTE.replace("raw AS (SELECT DISTINCT * FROM chat_log)", "raw AS (SELECT * FROM merged)", 1) + """
SELECT * FROM features"""

FEED_SESSIONS_STREAM_SQL = "WITH " + FEED_INGEST_CTE + """,
""" + FEATURES_CTE.replace("raw AS (SELECT DISTINCT * FROM chat_log)", "raw AS (SELECT * FROM ingested)", 1) + """
SELECT fan_id, model_name, min(datetime) AS session_start, max(datetime) AS session_end, count(*)::BIGINT AS messages,
  count(fan_message)::BIGINT AS fan_messages, sum(coalesce(revenue, 0))::DECIMAL(38,2) AS revenue,
  count(*) FILTER (WHERE purchased > 0)::BIGINT AS purchases
FROM labelled GROUP BY fan_id, model_name, session_seq"""

FEED_DAILY_ACTIVE_PAIRS_SQL = "WITH " + FEED_INGEST_CTE + """,
""" + CLEAN_LOG_CTE.replace("raw AS (SELECT DISTINCT * FROM chat_log)", "raw AS (SELECT * FROM ingested)", 1) + """
SELECT model_name, CAST(datetime AS DATE) AS day, count(DISTINCT fan_id)::BIGINT AS active_pairs,
  count(*)::BIGINT AS messages, count(fan_message)::BIGINT AS fan_messages
FROM clean GROUP BY 1, 2"""

FEED_HOURLY_REVENUE_STREAM_SQL = "WITH " + FEED_INGEST_CTE + """,
usable AS (SELECT * FROM fparsed WHERE model_name IS NOT NULL AND sent IS NOT NULL),
judged AS (
  SELECT *, max(sent) OVER (ORDER BY received_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM usable
),
accepted AS (
  SELECT * FROM judged WHERE before IS NULL OR epoch_us(before) - epoch_us(sent) <= 172800000000
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at, delivery_id) = 1
)
SELECT model_name, date_trunc('hour', sent) AS hour, count(*)::BIGINT AS messages,
  sum(CASE WHEN revenue IS NULL OR isnan(revenue) THEN 0 ELSE revenue END) AS revenue,
  count(*) FILTER (WHERE purchased)::BIGINT AS purchases
FROM accepted GROUP BY 1, 2"""

BIG_PURCHASE_ALERTS_SQL = "WITH " + FEED_INGEST_CTE + """,
firsts AS (
  SELECT * FROM fparsed WHERE sent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at, delivery_id) = 1
)
SELECT seq, delivery_id, fan_id, model_name, sent AS sent_time, received_at, revenue
FROM firsts WHERE purchased AND NOT isnan(revenue) AND revenue >= 100"""
