"""Transcripts, token estimates, chunks and prompts for profile extraction.

Transcripts are built from the raw log (notices and junk ids stay), one per
pair, turns joined in message-id order.  Turns are first joined inside
(pair, id range) groups, in parallel, and those pieces are joined per pair,
so a hot pair's work is spread out until its single output string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import ordered_join, pair_key, transcript_turn
from chatlens.operators.clean import CHAT_LOG_COLUMNS, PAIR, drop_repeated_seq

TURN_SEPARATOR = "\n---\n"
SEQ_BUCKET = 1 << 20
CHARS_PER_TOKEN = 3.3

# Request budget of the extraction model: total tokens per request, tokens
# kept for the reply, and the prompt's own size in tokens and characters.
TOKEN_LIMIT = 5000
OUTPUT_TOKENS = 800
PROMPT_OVERHEAD_TOKENS = 581
PROMPT_OVERHEAD_CHARS = 1919
CHARS_PER_SLICE_TOKEN = 3.0

DEFAULT_INSTRUCTION = (
    "You read a conversation between a fan and a creator account and return one JSON object with "
    "exactly these string fields: demographics, personal_details, life_events, personality_and_needs, "
    "purchase_motivators, communication_patterns. Use \"Not mentioned\" for a field the conversation "
    "gives no evidence for. Return only the JSON object."
)
DEFAULT_PREFIX = "Conversation:\n\n"


def estimate_tokens(text) -> F.Column:
    """Token estimate of a text: floor(characters / 3.3)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.floor(F.char_length(c) / F.lit(CHARS_PER_TOKEN)).cast("bigint")


def transcript_rows(log: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Raw rows with pair present, one per ``seq``, with their id range ``_sbucket``."""
    rows = (
        log.select(*CHAT_LOG_COLUMNS)
        .filter(F.col("fan_id").isNotNull() & F.col("model_name").isNotNull())
        .withColumn("_sbucket", F.floor(F.col("seq") / F.lit(seq_bucket)).cast("bigint"))
    )
    return drop_repeated_seq(rows, Window.partitionBy(*PAIR, "_sbucket").orderBy("seq"))


def fan_transcripts(log: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """One transcript per pair: ``Model: ...\\nFan: ...`` turns joined by ``\\n---\\n`` in seq order."""
    pieces = (
        transcript_rows(log, seq_bucket)
        .withColumn("_turn", transcript_turn())
        .groupBy(*PAIR, "_sbucket")
        .agg(ordered_join("_turn", TURN_SEPARATOR, ["seq"]).alias("_piece"), F.count(F.lit(1)).alias("_n"))
    )
    return pieces.groupBy(*PAIR).agg(
        F.sum("_n").cast("bigint").alias("n_turns"),
        ordered_join("_piece", TURN_SEPARATOR, ["_sbucket"]).alias("full_conversation"),
    ).select(pair_key().alias("fan_model_id"), *PAIR, "n_turns", "full_conversation")


def transcript_preview(log: DataFrame, n: int = 5, width: int = 200, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """The first ``n`` transcripts by (fan_model_id, fan_id, model_name), text cut to ``width`` characters.

    The first keys are chosen from a narrow key scan, and only those ``n``
    transcripts are built.
    """
    keys = (
        log.select(*PAIR)
        .filter(F.col("fan_id").isNotNull() & F.col("model_name").isNotNull())
        .distinct()
        .withColumn("fan_model_id", pair_key())
        .orderBy("fan_model_id", "fan_id", "model_name")
        .limit(n)
    )
    chosen = log.join(F.broadcast(keys.select(*PAIR)), PAIR, "left_semi")
    return (
        fan_transcripts(chosen, seq_bucket)
        .select(
            "fan_model_id",
            "fan_id",
            "model_name",
            F.char_length("full_conversation").cast("bigint").alias("chars"),
            F.substring("full_conversation", 1, width).alias("preview"),
        )
        .orderBy("fan_model_id", "fan_id", "model_name")
    )


def chunk_budget(
    limit: int = TOKEN_LIMIT, output: int = OUTPUT_TOKENS, overhead: int = PROMPT_OVERHEAD_TOKENS
) -> int:
    """Input tokens left for transcript text in one request."""
    return limit - output - overhead


def transcript_chunks(
    transcripts: DataFrame,
    limit: int = TOKEN_LIMIT,
    output: int = OUTPUT_TOKENS,
    overhead_tokens: int = PROMPT_OVERHEAD_TOKENS,
    overhead_chars: int = PROMPT_OVERHEAD_CHARS,
) -> DataFrame:
    """Cut transcripts over the token budget into fixed, non-overlapping character slices.

    A transcript within the budget is one chunk (index 0).  Longer ones are
    cut every ``floor(budget * 3.0)`` characters.  Blank chunks and chunks
    whose prompt plus reply would exceed ``limit`` are dropped; kept chunks
    keep their index.
    """
    budget = chunk_budget(limit, output, overhead_tokens)
    width = int(budget * CHARS_PER_SLICE_TOKEN)
    text = F.col("full_conversation")
    # A long text is cut by one linear regex pass into runs of ``width``
    # characters (the last shorter); the slices live in one array, whose total
    # size is the text's, and only then become rows.
    slices = F.when(estimate_tokens(text) <= budget, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{width}}}"), 0)
    )
    chunks = transcripts.select(
        "fan_model_id", *PAIR, F.posexplode(slices).alias("chunk_index", "chunk")
    ).select("fan_model_id", *PAIR, F.col("chunk_index").cast("int"), "chunk").withColumn(
        "chars", F.char_length("chunk").cast("bigint")
    )
    too_big = (
        F.floor((F.col("chars") + F.lit(overhead_chars)) / F.lit(CHARS_PER_TOKEN)) + F.lit(output) > F.lit(limit)
    )
    blank = F.regexp_replace("chunk", r"(?U)\s", "") == F.lit("")
    return chunks.filter(~blank & ~too_big)


def token_estimate(transcripts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per pair: characters, estimated tokens and kept chunks; plus the run's total tokens.

    The total is a one-row aggregate broadcast back to every row.
    """
    per_pair = transcripts.select(
        *PAIR,
        F.char_length("full_conversation").cast("bigint").alias("chars"),
        estimate_tokens("full_conversation").alias("tokens"),
    )
    kept = chunks.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("chunks"))
    total = per_pair.agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("total_tokens"))
    return (
        per_pair.join(kept, PAIR, "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(0)).cast("bigint"))
        .crossJoin(F.broadcast(total))
        .select(*PAIR, "chars", "tokens", "chunks", "total_tokens")
    )


def chunk_prompts(chunks: DataFrame, instruction: str = DEFAULT_INSTRUCTION, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Each chunk wrapped in a system message (``instruction``) and a user message (``prefix`` + chunk)."""
    user = F.concat(F.lit(prefix), F.col("chunk"))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(instruction).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )
    prompt_tokens = F.lit(int(len(instruction) / CHARS_PER_TOKEN)) + estimate_tokens(user)
    return chunks.select(
        "fan_model_id", *PAIR, "chunk_index", messages.alias("messages"), prompt_tokens.cast("bigint").alias("prompt_tokens")
    )


def preview(df: DataFrame, order_by: list[str], text_columns: list[str], n: int = 5, width: int = 80) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with the given text columns cut to ``width`` characters."""
    cut = {c: F.substring(c, 1, width) for c in text_columns}
    return df.orderBy(*order_by).limit(n).withColumns(cut)
