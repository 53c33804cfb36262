"""DuckDB statements of what the core queries return, used as tests.

Each statement runs over the input tables registered as views under their
own names.  Unicode white space is matched with RE2's ``\\pZ`` plus the
ASCII controls, the same class Java's ``(?U)\\s`` uses.
"""

WS = r"[\t\n\x0B\f\r\x{85}\pZ]"

CLEAN_LOG_CTE = rf"""
raw AS (SELECT DISTINCT * FROM chat_log),
clean AS (
  SELECT *, fan_id || '_' || model_name AS fan_model_id FROM raw
  WHERE fan_id IS NOT NULL AND model_name IS NOT NULL AND datetime IS NOT NULL
    AND regexp_replace(fan_id, '^{WS}+|{WS}+$', '', 'g') <> '!'
    AND NOT coalesce(contains(fan_message, 'System:'), false)
    AND (fan_message IS NOT NULL OR chatter_message IS NOT NULL)
)"""

SESSIONS_CTE = CLEAN_LOG_CTE + r""",
gaps AS (
  SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER
      (PARTITION BY fan_id, model_name ORDER BY datetime, seq) AS gap_us
  FROM clean
),
labelled AS (
  SELECT *, (gap_us IS NULL OR gap_us > 14400000000) AS new_session,
    sum(CASE WHEN gap_us IS NULL OR gap_us > 14400000000 THEN 1 ELSE 0 END) OVER
      (PARTITION BY fan_id, model_name ORDER BY datetime, seq ROWS UNBOUNDED PRECEDING)::INT AS session_seq
  FROM gaps
)"""

CHAT_LOG_CLEAN_SQL = "WITH " + CLEAN_LOG_CTE + """
SELECT seq, fan_id, model_name, datetime, fan_message, chatter_message, price, purchased, revenue, fan_model_id
FROM clean"""

MESSAGE_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT seq, fan_id, model_name, datetime, gap_us, new_session, session_seq FROM labelled"""

FEATURES_CTE = SESSIONS_CTE + r""",
agg AS (
  SELECT fan_id, model_name, session_seq,
    sum(coalesce(revenue, 0)) AS total_revenue, sum(coalesce(purchased, 0))::BIGINT AS num_purchases,
    count(fan_message)::BIGINT AS message_count, min(datetime) AS conversation_start,
    max(datetime) AS conversation_end,
    min(CASE WHEN purchased > 0 THEN datetime END) AS first_purchase_time
  FROM labelled GROUP BY fan_id, model_name, session_seq
),
before AS (
  SELECT l.fan_id, l.model_name, l.session_seq, count(*)::BIGINT AS n_before
  FROM labelled l JOIN agg a USING (fan_id, model_name, session_seq)
  WHERE l.datetime < a.first_purchase_time
  GROUP BY l.fan_id, l.model_name, l.session_seq
),
t AS (SELECT max(datetime) AS as_of FROM clean),
features AS (
  SELECT fan_id || '_' || model_name || '_conv_' ||
      CAST(row_number() OVER (ORDER BY fan_id, model_name, conversation_start) AS VARCHAR) AS conversation_id,
    a.fan_id, a.model_name, CAST(total_revenue AS DECIMAL(28,2)) AS total_revenue, num_purchases, message_count,
    conversation_start, conversation_end,
    (epoch_us(conversation_end) - epoch_us(conversation_start)) / 3600000000.0 AS duration_hours,
    CASE WHEN message_count > 0 THEN num_purchases / message_count
         WHEN num_purchases = 0 THEN 0.0 END AS purchase_rate,
    ((epoch_us(as_of) - epoch_us(conversation_end)) // 86400000000)::BIGINT AS days_since_last_message,
    conversation_end >= as_of - INTERVAL 2 DAY AS is_active,
    first_purchase_time,
    (epoch_us(first_purchase_time) - epoch_us(conversation_start)) / 3600000000.0 AS time_to_first_purchase_hours,
    CASE WHEN first_purchase_time IS NOT NULL THEN coalesce(b.n_before, 0) END AS messages_before_first_purchase
  FROM agg a LEFT JOIN before b USING (fan_id, model_name, session_seq) CROSS JOIN t
)"""

CONVERSATION_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

STAGE_ROWS_CTE = CLEAN_LOG_CTE + rf""",
clean_pairs AS (SELECT DISTINCT fan_id, model_name FROM clean),
srows AS (
  SELECT r.*, regexp_replace(coalesce(fan_message, '') || ' ' || coalesce(chatter_message, ''),
      '^{WS}+|{WS}+$', '', 'g') AS message
  FROM raw r SEMI JOIN clean_pairs USING (fan_id, model_name)
  WHERE datetime IS NOT NULL
),
bounds AS (
  SELECT fan_id, model_name, min(datetime) AS a, max(datetime) AS z,
    min(datetime) FILTER (WHERE price > 0) AS f, max(datetime) FILTER (WHERE price > 0) AS l,
    count(*) FILTER (WHERE price > 0) AS sale_rows, count(*) FILTER (WHERE purchased > 0) AS paid_rows
  FROM srows GROUP BY fan_id, model_name
),
staged AS (
  SELECT s.*, b.a, b.z, b.f, b.l,
    CASE WHEN b.f IS NULL OR s.datetime <= b.f THEN 1 WHEN s.datetime <= b.l THEN 2 ELSE 3 END AS stage
  FROM srows s JOIN bounds b USING (fan_id, model_name)
)"""

PAIR_SALE_BOUNDS_SQL = "WITH " + STAGE_ROWS_CTE + """
SELECT fan_id, model_name, a AS first_message, z AS last_message, f AS first_sale, l AS last_sale,
  sale_rows::BIGINT, paid_rows::BIGINT FROM bounds"""

STAGES_CTE = STAGE_ROWS_CTE + """,
stages AS (
  SELECT fan_id || '_' || model_name AS fan_model_id, fan_id, model_name, stage,
    CASE stage WHEN 1 THEN min(a) WHEN 2 THEN min(f) + INTERVAL 1 MICROSECOND
      ELSE min(l) + INTERVAL 1 MICROSECOND END AS start_time,
    CASE stage WHEN 1 THEN coalesce(min(f), min(z)) WHEN 2 THEN min(l) ELSE min(z) END AS end_time,
    string_agg(message, ' ' ORDER BY datetime, seq) AS text
  FROM staged GROUP BY fan_id, model_name, stage
)"""

STAGE_CONVERSATIONS_SQL = "WITH " + STAGES_CTE + "\nSELECT * FROM stages"

TRANSCRIPTS_CTE = r"""
traw AS (SELECT DISTINCT * FROM chat_log WHERE fan_id IS NOT NULL AND model_name IS NOT NULL),
transcripts AS (
  SELECT fan_id || '_' || model_name AS fan_model_id, fan_id, model_name, count(*)::BIGINT AS n_turns,
    string_agg('Model: ' || coalesce(chatter_message, '') || chr(10) || 'Fan: ' || coalesce(fan_message, ''),
      chr(10) || '---' || chr(10) ORDER BY seq) AS full_conversation
  FROM traw GROUP BY fan_id, model_name
)"""

FAN_TRANSCRIPTS_SQL = "WITH " + TRANSCRIPTS_CTE + "\nSELECT * FROM transcripts"

TRANSCRIPT_PREVIEW_SQL = "WITH " + TRANSCRIPTS_CTE + """
SELECT fan_model_id, fan_id, model_name, length(full_conversation)::BIGINT AS chars,
  substr(full_conversation, 1, 200) AS preview
FROM transcripts ORDER BY fan_model_id, fan_id, model_name LIMIT 5"""

CHUNKS_CTE = TRANSCRIPTS_CTE + rf""",
sliced AS (
  SELECT fan_model_id, fan_id, model_name, full_conversation,
    floor(length(full_conversation) / 3.3) <= 3619 AS whole,
    CASE WHEN floor(length(full_conversation) / 3.3) <= 3619 THEN 1
      ELSE ceil(length(full_conversation) / 10857) END::BIGINT AS n
  FROM transcripts
),
chunks0 AS (
  SELECT fan_model_id, fan_id, model_name, i::INT AS chunk_index,
    CASE WHEN whole THEN full_conversation ELSE substr(full_conversation, (i * 10857 + 1)::BIGINT, 10857) END AS chunk
  FROM sliced, range(0, n) r(i)
),
chunks AS (
  SELECT *, length(chunk)::BIGINT AS chars FROM chunks0
  WHERE regexp_replace(chunk, '{WS}', '', 'g') <> ''
    AND floor((length(chunk) + 1919) / 3.3) + 800 <= 5000
)"""

TRANSCRIPT_CHUNKS_SQL = "WITH " + CHUNKS_CTE + "\nSELECT * FROM chunks"

TOKEN_ESTIMATE_SQL = "WITH " + CHUNKS_CTE + """,
per AS (SELECT fan_id, model_name, length(full_conversation)::BIGINT AS chars,
  floor(length(full_conversation) / 3.3)::BIGINT AS tokens FROM transcripts)
SELECT p.fan_id, p.model_name, chars, tokens,
  (SELECT count(*) FROM chunks c WHERE c.fan_id = p.fan_id AND c.model_name = p.model_name)::BIGINT AS chunks,
  (SELECT sum(tokens) FROM per)::BIGINT AS total_tokens
FROM per p"""
