"""Usage sessions and daily usage rows, both from the same mergeable slots of telemetry.

A slot is a stretch of time as long as the pause that ends a session. All signals that a user has in one
slot therefore belong together, and counts, sums and first and last times are all that is kept of them.
Spark adds slots up before any shuffle, and slots of later telemetry merge with stored ones. A user with a
third of all signals has no more slots than anyone who is active all day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from myolake.operators.telemetry import ACCURATE_AMPLITUDE

GAP = timedelta(minutes=30)
# Sessions are first put together within stretches of this length, each in a task of its own.
STRETCH = "30 days"
SLOT_KEY = ("user_id", "report_date", "slot")


def usage_slots(telemetry: DataFrame, gap: timedelta = GAP, tasks: int | None = None) -> DataFrame:
    """Figures per user, date and slot of ``gap``; signals without a time are left out.

    With ``tasks``, signals are dealt to so many tasks by user and date before they are added up. Most users
    have few signals in a slot, so adding up first would hold nearly all rows of a task in memory.
    """
    width = f"{gap // timedelta(microseconds=1)} microseconds"
    timed = telemetry.where(F.col("signal_time").isNotNull()).withColumn("report_date", F.to_date("signal_time"))
    if tasks:
        timed = timed.repartition(tasks, "user_id", "report_date")
    return timed.withColumn("slot", F.window("signal_time", width)["start"]).groupBy(*SLOT_KEY).agg(
        F.min("signal_time").alias("first_signal"),
        F.max("signal_time").alias("last_signal"),
        F.count(F.lit(1)).alias("signals"),
        F.sum("signal_duration").alias("sum_duration"),
        F.count_if(F.col("signal_amplitude") >= ACCURATE_AMPLITUDE).alias("accurate"),
        F.collect_set("muscle_group").alias("muscles"),
    )


def merge_slots(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Slots of both inputs, those of the same user and time added up."""
    return stored.unionByName(more).groupBy(*SLOT_KEY).agg(
        F.min("first_signal").alias("first_signal"),
        F.max("last_signal").alias("last_signal"),
        F.sum("signals").alias("signals"),
        F.sum("sum_duration").alias("sum_duration"),
        F.sum("accurate").alias("accurate"),
        F.array_distinct(F.flatten(F.collect_list("muscles"))).alias("muscles"),
    )


def _begins(start: str, end: str, keys: list[str], gap: timedelta) -> Column:
    """1 where a row begins after a longer pause than ``gap``, or is the first of its key."""
    before = F.lag(end).over(Window.partitionBy(*keys).orderBy(start))
    return F.when(F.col(start) - before <= F.lit(gap), 0).otherwise(1)


def _joined(pieces: DataFrame, keys: list[str], gap: timedelta, tasks: int | None = None) -> DataFrame:
    """Pieces of sessions with the same keys, put together where the pause between them is short."""
    if tasks:
        pieces = pieces.repartition(tasks, *keys)
    so_far = Window.partitionBy(*keys).orderBy("session_start").rowsBetween(Window.unboundedPreceding, 0)
    numbered = pieces.withColumn("_new", _begins("session_start", "session_end", keys, gap)).withColumn("_session", F.sum("_new").over(so_far))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("signals").alias("signals")
    )


def usage_sessions(slots: DataFrame, gap: timedelta = GAP, tasks: int | None = None) -> DataFrame:
    """One row per session: a user's signals, each at most ``gap`` after the one before.

    Sessions are cut within each stretch of a user's time. Only those that reach close to a border of
    their stretch can go on in the next one; these few are then compared per user. ``tasks`` is the number
    of tasks for either step; without it the session's setting counts.
    """
    pieces = slots.select(
        "user_id",
        F.window("slot", STRETCH).alias("_stretch"),
        F.col("first_signal").alias("session_start"),
        F.col("last_signal").alias("session_end"),
        "signals",
    )
    within = _joined(pieces, ["user_id", "_stretch"], gap, tasks)
    at_border = (F.col("session_start") - F.col("_stretch.start") <= F.lit(gap)) | (F.col("_stretch.end") - F.col("session_end") <= F.lit(gap))
    placed = within.withColumn("_stretch", F.when(~at_border, F.col("_stretch.start")))
    return _joined(placed, ["user_id", "_stretch"], gap, tasks).select("user_id", "session_start", "session_end", "signals")


def daily_usage_rows(slots: DataFrame, as_of: Column, gap: timedelta = GAP) -> DataFrame:
    """Daily report rows whose ``session_count`` is the number of sessions with a signal on that date.

    Between two signals of one date lies none of another, so a date's own slots are enough to count its
    sessions, also those that began the day before.
    """
    marked = slots.withColumn("_new", _begins("first_signal", "last_signal", ["user_id", "report_date"], gap))
    days = marked.groupBy("user_id", "report_date").agg(
        F.sum("signals").alias("total_signals"),
        F.sum("sum_duration").alias("sum_duration"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("muscles")))), ",").alias("muscle_groups"),
        F.sum("_new").alias("session_count"),
        F.sum("accurate").alias("accurate"),
    )
    return days.select(
        "user_id",
        "report_date",
        "total_signals",
        (F.col("sum_duration").cast("double") / F.col("total_signals")).alias("avg_duration"),
        "muscle_groups",
        "session_count",
        (F.col("accurate").cast("double") / F.col("total_signals")).alias("avg_accuracy"),
        as_of.alias("created_at"),
    )
