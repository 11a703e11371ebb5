"""Aggregates and transforms over muscle-signal telemetry.

Every per-user aggregate is computed from *per (user, muscle) partials*: one hash aggregation
that Spark combines map-side, so a user owning a third of all rows still sends only one partial
row per map task through the shuffle. Muscle lists and histograms are then built from the
small partial table, never by collecting raw rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myolake.functions.numbers import decimal_5_2, truncated_integer_or_zero, unsigned_32
from myolake.functions.text import empty_if_null
from myolake.functions.times import parse_signal_time
from myolake.operators.barrier import barrier

PARTIAL_COLUMNS = (
    "user_id",
    "muscle_group",
    "n_rows",
    "n_timed",
    "sum_duration",
    "sum_amplitude",
    "max_frequency",
    "last_signal_time",
)


def muscle_partials(telemetry: DataFrame) -> DataFrame:
    """Per (user, muscle) mergeable partial aggregates: counts, sums and maxima."""
    return telemetry.groupBy("user_id", "muscle_group").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("signal_time").alias("n_timed"),
        F.sum("signal_duration").alias("sum_duration"),
        F.sum("signal_amplitude").alias("sum_amplitude"),
        F.max("signal_frequency").alias("max_frequency"),
        F.max("signal_time").alias("last_signal_time"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partials of the same (user, muscle), e.g. from several increments."""
    return partials.groupBy("user_id", "muscle_group").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_timed").alias("n_timed"),
        F.sum("sum_duration").alias("sum_duration"),
        F.sum("sum_amplitude").alias("sum_amplitude"),
        F.max("max_frequency").alias("max_frequency"),
        F.max("last_signal_time").alias("last_signal_time"),
    )


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def user_rollup(partials: DataFrame) -> DataFrame:
    """Per-user statistics and the code-point-sorted muscle entries from (user, muscle) partials.

    ``muscles`` is an array of ``struct(muscle_group, n_rows)`` sorted by muscle text; its size is
    the number of distinct muscle spellings of the user, not the number of signals.
    """
    agg = partials.groupBy("user_id").agg(
        F.sum("n_rows").alias("signal_rows"),
        F.sum("n_timed").alias("total_signals"),
        F.sum("sum_duration").alias("sum_duration"),
        F.sum("sum_amplitude").alias("sum_amplitude"),
        F.max("max_frequency").alias("max_frequency"),
        F.max("last_signal_time").alias("last_signal_time"),
        F.array_sort(F.collect_list(F.struct("muscle_group", "n_rows"))).alias("muscles"),
    )
    return agg.select(
        "user_id",
        "total_signals",
        "signal_rows",
        _mean(F.col("sum_duration"), F.col("signal_rows")).alias("avg_signal_duration_sec"),
        _mean(F.col("sum_amplitude"), F.col("signal_rows")).alias("avg_signal_amplitude"),
        "max_frequency",
        "last_signal_time",
        "muscles",
    )


def histogram_json(muscles: Column) -> Column:
    """Compact JSON object of muscle -> count, keys in code-point order, non-ASCII unescaped."""
    return F.to_json(F.map_from_entries(muscles))


def raw_muscle_list(muscles: Column) -> Column:
    """Every muscle value with repeats, sorted: each sorted entry repeated by its count."""
    return F.flatten(F.transform(muscles, lambda e: F.array_repeat(e["muscle_group"], e["n_rows"].cast("int"))))


def distinct_muscles(muscles: Column) -> Column:
    return F.transform(muscles, lambda e: e["muscle_group"])


def user_stats(telemetry: DataFrame) -> DataFrame:
    """Lifetime statistics per user id, unknown ids and 0 included."""
    return user_rollup(muscle_partials(telemetry)).select(
        "user_id",
        "total_signals",
        "signal_rows",
        "avg_signal_duration_sec",
        "avg_signal_amplitude",
        "max_frequency",
        "last_signal_time",
    )


def muscle_histogram(telemetry: DataFrame) -> DataFrame:
    """Per user: compact JSON histogram of muscle groups, row count and number of keys."""
    return user_rollup(muscle_partials(telemetry)).select(
        "user_id",
        histogram_json(F.col("muscles")).alias("muscle_usage_count"),
        F.col("signal_rows"),
        F.size("muscles").cast("bigint").alias("distinct_muscles"),
    )


def muscle_list(telemetry: DataFrame) -> DataFrame:
    """Per user: every muscle value with repeats, sorted by code point, and its length."""
    return user_rollup(muscle_partials(telemetry)).select(
        "user_id",
        raw_muscle_list(F.col("muscles")).alias("muscle_usage_count_raw"),
        F.col("signal_rows").alias("muscle_usage_count"),
    )


def muscle_distinct(telemetry: DataFrame) -> DataFrame:
    """Per user: the sorted set of distinct muscle values."""
    return user_rollup(muscle_partials(telemetry)).select(
        "user_id", distinct_muscles(F.col("muscles")).alias("unique_muscles_used")
    )


def join_live_customers(telemetry: DataFrame, live_dim: DataFrame) -> DataFrame:
    """Every signal of a live customer, with the customer's attributes.

    The dimension has one row per id, so no signal is multiplied. It is broadcast when its size
    allows. Otherwise both sides are shuffled, and adaptive execution splits the hot user's
    partition: it does so only when each side comes straight from a shuffle, hence the barrier
    behind the dimension's own aggregation.
    """
    dim = barrier(live_dim.select(F.col("id").alias("user_id"), "name", "age", "gender", "email", "country"))
    return telemetry.join(dim, "user_id", "inner")


def ingest_feed(feed: DataFrame) -> DataFrame:
    """Typed telemetry rows from raw upload text; every line survives.

    Ids that are not a plain ASCII number become 0 (fractions truncate), counts outside
    0..4294967295 and malformed amplitudes become null, times follow the strict device rule
    with the fraction dropped, and missing text becomes ''.
    """
    return feed.select(
        "line_id",
        truncated_integer_or_zero(F.col("user_id")).alias("user_id"),
        empty_if_null(F.col("prosthesis_type")).alias("prosthesis_type"),
        empty_if_null(F.col("muscle_group")).alias("muscle_group"),
        unsigned_32(F.col("signal_frequency")).alias("signal_frequency"),
        unsigned_32(F.col("signal_duration")).alias("signal_duration"),
        decimal_5_2(F.col("signal_amplitude")).alias("signal_amplitude"),
        parse_signal_time(F.col("signal_time"), keep_fraction=False).alias("signal_time"),
    )


def clean_signal_times(feed: DataFrame) -> DataFrame:
    """Line id and its signal time parsed by the strict rule, fraction kept to the microsecond."""
    return feed.select("line_id", parse_signal_time(F.col("signal_time")).alias("signal_time"))


# Our definitions for the daily table (the source application fills it by hand): a session is a
# clock hour with at least one signal, and accuracy is the share of signals whose amplitude
# reaches this threshold.
ACCURATE_AMPLITUDE = 10


def daily_usage(telemetry: DataFrame, as_of: Column) -> DataFrame:
    """Per user and calendar day of timed signals: the daily report row."""
    timed = telemetry.where(F.col("signal_time").isNotNull())
    day = timed.groupBy("user_id", F.to_date("signal_time").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_signals"),
        F.sum("signal_duration").alias("sum_duration"),
        F.array_join(F.array_sort(F.collect_set("muscle_group")), ",").alias("muscle_groups"),
        # Distinct clock hours as a 24-bit mask: a plain hash aggregate, no collected set.
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(signal_time))"))).alias("session_count"),
        F.sum(F.when(F.col("signal_amplitude") >= ACCURATE_AMPLITUDE, 1).otherwise(0)).alias("accurate"),
    )
    return day.select(
        "user_id",
        "report_date",
        "total_signals",
        (F.col("sum_duration").cast("double") / F.col("total_signals")).alias("avg_duration"),
        "muscle_groups",
        F.col("session_count").cast("bigint").alias("session_count"),
        (F.col("accurate").cast("double") / F.col("total_signals")).alias("avg_accuracy"),
        as_of.alias("created_at"),
    )


def quality_by_day(telemetry: DataFrame, customers: DataFrame) -> DataFrame:
    """Per calendar day of ``signal_time`` (null for rows without a time): rows received, rows
    without a time, rows of ids that are no customer, rows with id 0, and extra copies of
    re-sent rows (a row seen n times counts n - 1).

    Copies are found by grouping on every column, which Spark combines map-side, so a group of
    copies holding a third of all rows costs one partial per map task. Customer ids are matched
    with a left join that the planner broadcasts only when the id list is small.
    """
    cols = list(telemetry.columns)
    copies = telemetry.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    ids = customers.select(F.col("id").alias("_customer_id"), F.lit(True).alias("_known")).distinct()
    marked = copies.join(ids, copies["user_id"] == ids["_customer_id"], "left")
    return marked.groupBy(F.to_date("signal_time").alias("report_date")).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("signal_time").isNull(), F.col("_n")).otherwise(0)).alias("rows_without_time"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).alias("unknown_user_rows"),
        F.sum(F.when(F.col("user_id") == 0, F.col("_n")).otherwise(0)).alias("zero_user_rows"),
        F.sum(F.col("_n") - 1).alias("extra_copies"),
    )
