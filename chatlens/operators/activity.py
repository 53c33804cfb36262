"""Activity, revenue and retention reports over the cleaned log and its sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import pair_key, words
from chatlens.functions.timecols import US_PER_DAY, micros_between, whole_days_between
from chatlens.operators.clean import PAIR, clean_rows, keep_clean_row, latest_clean_time
from chatlens.operators.features import add_derived_features, number_sessions, session_table
from chatlens.operators.positions import attach_pair_values, with_pair_position
from chatlens.operators.sessions import label_sessions




def _revenue() -> F.Column:
    return F.coalesce(F.col("revenue"), F.lit(0))


def _money(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(38,2)")


def session_counts(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """One row: cleaned messages, sessions, pairs, fans and fans with several accounts.

    Counted from the session table in stages (pair, then fan, then total)
    instead of distinct aggregates, so each step works on a smaller table.
    """
    per_pair = session_table(log, bucket_us).groupBy(*PAIR).agg(
        F.sum("row_count").alias("_m"), F.count(F.lit(1)).alias("_s")
    )
    per_fan = per_pair.groupBy("fan_id").agg(
        F.sum("_m").alias("_m"), F.sum("_s").alias("_s"), F.count(F.lit(1)).alias("_accounts")
    )
    return per_fan.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("_accounts"), F.lit(0)).cast("bigint").alias("pairs"),
        F.count(F.lit(1)).cast("bigint").alias("fans"),
        F.count_if(F.col("_accounts") > 1).cast("bigint").alias("multi_account_fans"),
    )


def pair_key_collisions(log: DataFrame) -> DataFrame:
    """Joined pair-key strings produced by two or more distinct pairs.

    Colliding keys are found on the distinct-pair table first; only rows of
    those pairs are then counted.
    """
    named = log.select("seq", *PAIR).filter(F.col("fan_id").isNotNull() & F.col("model_name").isNotNull())
    pairs = named.select(*PAIR).distinct().withColumn("fan_model_id", pair_key())
    colliding = (
        pairs.withColumn("_pairs", F.count(F.lit(1)).over(Window.partitionBy("fan_model_id")))
        .filter(F.col("_pairs") > 1)
        .select(*PAIR, "fan_model_id", "_pairs")
    )
    return (
        named.join(colliding, PAIR)
        .groupBy("fan_model_id")
        .agg(F.max("_pairs").cast("bigint").alias("pairs"), F.count_distinct("seq").cast("bigint").alias("rows"))
    )


def pair_totals_from_sessions(sessions: DataFrame) -> DataFrame:
    """Per pair: sessions and sums of revenue, purchases, messages and hours; last activity."""
    return sessions.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        _money(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("num_purchases").cast("bigint").alias("total_purchases"),
        F.sum("message_count").cast("bigint").alias("total_messages"),
        F.sum("duration_hours").alias("total_hours"),
        F.max("conversation_end").alias("last_active"),
    ).select(pair_key().alias("fan_model_id"), *PAIR, "sessions", "total_revenue", "total_purchases",
             "total_messages", "total_hours", "last_active")


def unnumbered_sessions(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Session rows with duration (no global numbering needed)."""
    return session_table(log, bucket_us).withColumn(
        "duration_hours", micros_between("conversation_start", "conversation_end") / F.lit(3.6e9)
    )


def pair_totals(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per pair: sessions, revenue, purchases, fan messages and hours summed over its sessions, last activity."""
    return pair_totals_from_sessions(unnumbered_sessions(log, bucket_us))


def fan_totals(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per fan (exact id): accounts, messages, sessions, revenue, purchases, first and last seen."""
    per_pair = session_table(log, bucket_us).groupBy(*PAIR).agg(
        F.sum("row_count").alias("_m"),
        F.count(F.lit(1)).alias("_s"),
        F.sum("total_revenue").alias("_r"),
        F.sum("num_purchases").alias("_p"),
        F.min("conversation_start").alias("_first"),
        F.max("conversation_end").alias("_last"),
    )
    return per_pair.groupBy("fan_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("_m").cast("bigint").alias("messages"),
        F.sum("_s").cast("bigint").alias("sessions"),
        _money(F.sum("_r")).alias("revenue"),
        F.sum("_p").cast("bigint").alias("purchases"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )


def fan_account_distribution(fans: DataFrame) -> DataFrame:
    """Fans and their revenue by number of accounts they talk to."""
    groups = fans.groupBy("accounts").agg(
        F.count(F.lit(1)).cast("bigint").alias("fans"), _money(F.sum("revenue")).alias("revenue")
    )
    total = fans.agg(F.count(F.lit(1)).alias("_all"))
    return groups.crossJoin(F.broadcast(total)).select(
        "accounts", "fans", (F.col("fans") / F.col("_all")).alias("share"), "revenue"
    )


def model_hourly_activity(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per account and hour of day: fan messages, purchases, revenue, and the account's best hour."""
    hourly = (
        clean_rows(log, bucket_us)
        .groupBy("model_name", F.hour("datetime").alias("hour"))
        .agg(
            F.count("fan_message").cast("bigint").alias("fan_messages"),
            F.count_if(F.col("purchased") > 0).cast("bigint").alias("purchases"),
            _money(F.sum(_revenue())).alias("revenue"),
        )
    )
    best = F.row_number().over(Window.partitionBy("model_name").orderBy(F.desc("fan_messages"), "hour")) == 1
    return hourly.withColumn("best_hour", best).withColumn("hour", F.col("hour").cast("int"))


def account_overlap(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per unordered account pair: shared fans and those fans' revenue at each account.

    Rows are first reduced to one row per (fan, account), so a fan's share
    of the self-join is bounded by its number of accounts squared, never by
    its message count.
    """
    per_pair = clean_rows(log, bucket_us).groupBy(*PAIR).agg(F.sum(_revenue()).alias("_rev"))
    a = per_pair.select("fan_id", F.col("model_name").alias("account_a"), F.col("_rev").alias("_rev_a"))
    b = per_pair.select("fan_id", F.col("model_name").alias("account_b"), F.col("_rev").alias("_rev_b"))
    return (
        a.join(b, "fan_id")
        .filter(F.col("account_a") < F.col("account_b"))
        .groupBy("account_a", "account_b")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("shared_fans"),
            _money(F.sum("_rev_a")).alias("revenue_a"),
            _money(F.sum("_rev_b")).alias("revenue_b"),
        )
    )


def daily_revenue_rollup(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Revenue, purchases, messages and pairs per account and day, with account and grand totals."""
    per_fan_day = (
        clean_rows(log, bucket_us)
        .groupBy("model_name", F.to_date("datetime").alias("day"), "fan_id")
        .agg(
            F.sum(_revenue()).alias("_r"),
            F.count_if(F.col("purchased") > 0).alias("_p"),
            F.count(F.lit(1)).alias("_m"),
        )
    )
    rolled = per_fan_day.rollup("model_name", "day").agg(
        F.grouping_id().alias("_g"),
        _money(F.sum("_r")).alias("revenue"),
        F.sum("_p").cast("bigint").alias("purchases"),
        F.sum("_m").cast("bigint").alias("messages"),
        F.count_distinct("fan_id", "model_name").cast("bigint").alias("pairs"),
    )
    level = F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "account").otherwise("total")
    return rolled.select(level.alias("level"), "model_name", "day", "revenue", "purchases", "messages", "pairs")


def rolling_revenue_7d(log: DataFrame, bucket_us: int | None = None, days: int = 7) -> DataFrame:
    """Per account and active day: the day's revenue and the trailing ``days``-day revenue and purchases."""
    daily = (
        clean_rows(log, bucket_us)
        .groupBy("model_name", F.to_date("datetime").alias("day"))
        .agg(F.sum(_revenue()).alias("_r"), F.count_if(F.col("purchased") > 0).alias("_p"))
        .withColumn("_d", F.unix_date("day"))
    )
    w = Window.partitionBy("model_name").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "model_name",
        "day",
        _money(F.col("_r")).alias("revenue"),
        _money(F.sum("_r").over(w)).alias("revenue_7d"),
        F.sum("_p").over(w).cast("bigint").alias("purchases_7d"),
    )


def revenue_cohorts(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Pairs grouped by the Monday of their first week, followed week by week."""
    weekly = (
        clean_rows(log, bucket_us)
        .groupBy(*PAIR, F.trunc(F.to_date("datetime"), "week").alias("_week"))
        .agg(F.sum(_revenue()).alias("_r"))
    )
    cohort = F.min("_week").over(Window.partitionBy(*PAIR))
    tagged = weekly.withColumn("cohort_week", cohort).withColumn(
        "week_offset", (F.datediff("_week", "cohort_week") / 7).cast("int")
    )
    grid = tagged.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_pairs"), _money(F.sum("_r")).alias("revenue")
    )
    size = tagged.filter(F.col("week_offset") == 0).groupBy("cohort_week").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_pairs")
    )
    return grid.join(size, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_pairs", "active_pairs", "revenue"
    )


def offer_conversion(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per account and offer price: offers sent, offers paid, conversion and revenue."""
    return (
        clean_rows(log, bucket_us)
        .filter(F.col("price") > 0)
        .groupBy("model_name", "price")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("offers"),
            F.count_if(F.col("purchased") > 0).cast("bigint").alias("paid"),
            _money(F.sum(_revenue())).alias("revenue"),
        )
        .withColumn("conversion", F.col("paid") / F.col("offers"))
        .select("model_name", "price", "offers", "paid", "conversion", "revenue")
    )


def purchase_triggers(log: DataFrame, bucket_us: int | None = None, steps: int = 3) -> DataFrame:
    """For every purchase, the up to ``steps`` rows just before it in its pair.

    Each row gets its position in the pair; a purchase at position p asks for
    positions p-1 .. p-steps, an equi-join on (pair, position) that spreads
    a hot pair over many partitions.
    """
    rows = with_pair_position(clean_rows(log, bucket_us))
    wanted = (
        rows.filter(F.col("purchased") > 0)
        .select(*PAIR, F.col("seq").alias("purchase_seq"), "_pos")
        .withColumn("steps_back", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .withColumn("_want", F.col("_pos") - F.col("steps_back"))
        .filter(F.col("_want") >= 1)
        .drop("_pos")
    )
    earlier = rows.select(
        *PAIR, F.col("_pos").alias("_want"), F.col("seq").alias("prev_seq"), "chatter_message", "fan_message", "price"
    )
    return wanted.join(earlier, [*PAIR, "_want"]).select(
        "purchase_seq", F.col("steps_back").cast("int"), *PAIR, "prev_seq", "chatter_message", "fan_message", "price"
    )


def early_high_value_pairs(
    log: DataFrame, bucket_us: int | None = None, days: int = 7, top: int = 100
) -> DataFrame:
    """The ``top`` pairs by revenue in their first ``days`` days (a top-k report)."""
    rows = clean_rows(log, bucket_us)
    starts = rows.groupBy(*PAIR).agg(F.min("datetime").alias("first_message"))
    early = attach_pair_values(rows, starts).filter(
        micros_between("first_message", "datetime") < F.lit(days * US_PER_DAY)
    )
    per_pair = early.groupBy(*PAIR, "first_message").agg(
        _money(F.sum(_revenue())).alias("early_revenue"),
        F.count_if(F.col("purchased") > 0).cast("bigint").alias("early_purchases"),
    )
    best = per_pair.orderBy(F.desc("early_revenue"), "fan_id", "model_name").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("early_revenue"), "fan_id", "model_name"))
    return best.select(rank.cast("int").alias("rank"), *PAIR, "first_message", "early_revenue", "early_purchases")


def purchase_span_days(log: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per session: purchases and the days between its first and last purchase."""
    sessions = number_sessions(session_table(log, bucket_us))
    return sessions.select(
        "conversation_id",
        F.col("purchase_rows").alias("purchases"),
        F.col("first_purchase_time").alias("first_purchase"),
        F.col("last_purchase_time").alias("last_purchase"),
        (micros_between("first_purchase_time", "last_purchase_time") / F.lit(float(US_PER_DAY))).alias("span_days"),
    )


def churn_labels(log: DataFrame, bucket_us: int | None = None, window_days: int = 30) -> DataFrame:
    """Pairs active before the cut-off (latest time minus ``window_days``), churned if silent after it."""
    as_of = latest_clean_time(log).select(
        F.timestamp_add("DAY", F.lit(-window_days), F.col("as_of")).alias("cutoff")
    )
    labelled = label_sessions(clean_rows(log, bucket_us)).crossJoin(F.broadcast(as_of))
    before = F.col("datetime") < F.col("cutoff")
    per_pair = labelled.groupBy(*PAIR, "cutoff").agg(
        F.count_if(before).cast("bigint").alias("messages"),
        F.count_if(before & F.col("fan_message").isNotNull()).cast("bigint").alias("fan_messages"),
        F.count_if(before & F.col("new_session")).cast("bigint").alias("sessions"),
        _money(F.sum(F.when(before, _revenue()))).alias("revenue"),
        F.coalesce(F.sum(F.when(before, F.col("purchased"))), F.lit(0)).cast("bigint").alias("purchases"),
        F.max(F.when(before, F.col("datetime"))).alias("_last_before"),
        F.count_if(~before).alias("_after"),
    )
    return per_pair.filter(F.col("messages") > 0).select(
        *PAIR,
        "messages",
        "fan_messages",
        "sessions",
        "revenue",
        "purchases",
        whole_days_between("_last_before", "cutoff").alias("days_idle"),
        (F.col("_after") == 0).alias("churned"),
    )


def stand_in_arm() -> F.Column:
    """Deterministic stand-in arm: 'B' when the pair key has an odd number of characters."""
    return F.when(F.char_length(pair_key()) % 2 == 1, F.lit("B")).otherwise(F.lit("A"))


def experiment_assignment(pairs: DataFrame, seed: int = 42) -> DataFrame:
    """Assign every pair to arm 'A' or 'B' with probability one half.

    The arm is a bit of a seeded 64-bit hash of the pair, so it is the same
    under any partitioning or row order, and adding pairs changes no arm.
    """
    h = F.xxhash64(F.lit(seed), "fan_id", "model_name")
    arm = F.when(F.shiftrightunsigned(h, 63) == 1, F.lit("B")).otherwise(F.lit("A"))
    return pairs.select(*PAIR).distinct().select(*PAIR, arm.alias("arm"))


def experiment_metrics(log: DataFrame, arms: DataFrame | None = None, bucket_us: int | None = None) -> DataFrame:
    """Per arm: pairs, revenue per pair, conversion, time to first purchase, price per purchase, churn.

    ``arms`` maps (fan_id, model_name) to ``arm``; by default the stand-in
    arm of :func:`stand_in_arm` is used.
    """
    rows = clean_rows(log, bucket_us)
    sessions = add_derived_features(session_table(log, bucket_us), latest_clean_time(log))
    per_pair = sessions.groupBy(*PAIR).agg(
        F.sum("total_revenue").alias("_rev"),
        F.max(F.col("num_purchases") > 0).alias("_bought"),
        F.max("is_active").alias("_active"),
        F.sum("time_to_first_purchase_hours").alias("_ttf_sum"),
        F.count("time_to_first_purchase_hours").alias("_ttf_n"),
    )
    prices = rows.filter((F.col("purchased") > 0) & (F.col("price") > 0)).groupBy(*PAIR).agg(
        F.sum("price").alias("_price_sum"), F.count(F.lit(1)).alias("_price_n")
    )
    joined = per_pair.join(prices, PAIR, "left")
    if arms is None:
        joined = joined.withColumn("arm", stand_in_arm())
    else:
        joined = joined.join(arms.select(*PAIR, "arm"), PAIR)
    return joined.groupBy("arm").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg(F.col("_rev").cast("double")).alias("avg_revenue_per_pair"),
        F.avg(F.col("_bought").cast("double")).alias("conversion"),
        (F.sum("_ttf_sum") / F.sum("_ttf_n")).alias("avg_hours_to_first_purchase"),
        (F.sum("_price_sum").cast("double") / F.sum("_price_n")).alias("avg_price_per_purchase"),
        F.avg((~F.col("_active")).cast("double")).alias("churn_rate"),
    )


def approx_distinct_fans(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account, a HyperLogLog++ estimate of distinct fans (relative error about ``rsd``).

    Copies of a message do not change a distinct count, so only sketches are shuffled.
    """
    return (
        log.filter(keep_clean_row())
        .groupBy("model_name")
        .agg(F.approx_count_distinct("fan_id", rsd).cast("bigint").alias("approx_fans"))
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_session_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per account: approximate 50th, 90th and 99th percentile of session length and revenue."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_model = sessions.groupBy("model_name").agg(
        F.percentile_approx("duration_hours", QUANTILES, accuracy).alias("_d"),
        F.percentile_approx("total_revenue", QUANTILES, accuracy).alias("_r"),
    )
    return per_model.select(
        "model_name", F.posexplode(qs).alias("_i", "q"), "_d", "_r"
    ).select(
        "model_name",
        "q",
        F.col("_d")[F.col("_i")].alias("duration_hours"),
        F.col("_r")[F.col("_i")].cast("decimal(28,2)").alias("total_revenue"),
    )


def stop_list(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased."""
    return stop_words.select(F.lower(F.trim(F.regexp_replace("word", r"(?U)^\s+|\s+$", ""))).alias("word")).distinct()


def approx_top_words(
    log: DataFrame, stop_words: DataFrame, n: int = 20, bucket_us: int | None = None
) -> DataFrame:
    """The ``n`` most frequent non-stop words in fan messages.

    Counting is a map-side-combined aggregate, so even the most common word
    shuffles one partial count per partition; the counts are exact, which is
    within any error bound.
    """
    tokens = clean_rows(log, bucket_us).select(F.explode(words("fan_message")).alias("word"))
    counts = tokens.join(stop_list(stop_words), "word", "left_anti").groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("approx_count")
    )
    top = counts.orderBy(F.desc("approx_count"), "word").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("approx_count"), "word"))
    return top.select(rank.cast("int").alias("rank"), "word", "approx_count")
