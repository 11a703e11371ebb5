"""How usage develops: monthly totals, retention by starting week and trends of the muscle signal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from myolake.functions.text import strip_space
from myolake.operators.reports import LATEST_ORDER

DAY_MICROSECONDS = 86_400_000_000


def monthly_usage(daily: DataFrame) -> DataFrame:
    """Usage totals per user and calendar month. Each date counts once, with its newest row.

    ``average_accuracy`` is the plain mean over the month's days.
    """
    newest = F.max(F.struct(*LATEST_ORDER)).alias("day")
    days = daily.groupBy("user_id", "report_date").agg(newest).select("user_id", "day.*")
    sessions, accuracy = F.col("total_sessions"), F.col("average_accuracy")
    muscles = F.transform(F.flatten("muscle_lists"), strip_space)
    months = days.groupBy("user_id", F.trunc("report_date", "month").alias("month")).agg(
        F.count("*").alias("days"),
        F.sum("session_count").alias("total_sessions"),
        F.sum("total_signals").alias("total_signals"),
        F.sum(F.col("avg_duration") * F.col("session_count")).alias("total_usage_time"),
        # A mean of equal numbers can differ from them in its last digit.
        F.greatest(F.min("avg_accuracy"), F.least(F.max("avg_accuracy"), F.avg("avg_accuracy"))).alias("average_accuracy"),
        F.collect_list(F.split("muscle_groups", ",")).alias("muscle_lists"),
    )
    return months.select(
        "user_id",
        "month",
        "days",
        sessions,
        "total_signals",
        "total_usage_time",
        F.when(sessions == 0, 0.0).otherwise(F.try_divide("total_usage_time", sessions)).alias("average_session_time"),
        accuracy,
        F.array_join(F.array_sort(F.array_distinct(F.filter(muscles, lambda m: m != ""))), ",").alias("muscle_groups"),
    )


def usage_retention(telemetry: DataFrame) -> DataFrame:
    """Per week in which users began and per week since then, how many of them were active.

    Weeks start on Monday. Weeks in which nobody of a cohort was active have a row with 0.
    """
    week = F.to_date(F.date_trunc("week", "signal_time"))
    users = (
        telemetry.where(F.col("signal_time").isNotNull() & (F.col("user_id") != 0))
        .groupBy("user_id")
        .agg(F.collect_set(week).alias("weeks"))
        .withColumn("cohort_week", F.array_min("weeks"))
    )
    active = (
        users.select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users"))
    )
    # One row per pair of weeks from here on. The cohort's size is the number active in its first week.
    started = active.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    last = active.agg(F.max("week")).scalar()
    every_week = started.withColumn("week", F.explode(F.sequence("cohort_week", last, F.expr("interval 7 days"))))
    active_users = F.coalesce("active_users", F.lit(0))
    return every_week.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        F.expr("datediff(week, cohort_week) div 7").cast("int").alias("weeks_since"),
        "cohort_users",
        active_users.alias("active_users"),
        (active_users / F.col("cohort_users")).alias("retention"),
    )


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def signal_trends(telemetry: DataFrame) -> DataFrame:
    """Per user, device and muscle, the slope of the least-squares line of amplitude over time, per day.

    Sums are taken per day in whole microseconds and hundredths, then moved to the group's first signal.
    They are exact, so neither the order of rows nor the calendar date changes the slope, and a user with
    a third of all signals is added up before any shuffle. Groups without two different times have no line.
    """
    key = ["user_id", "prosthesis_type", "muscle_group"]
    time = F.unix_micros(F.col("signal_time").cast("timestamp"))
    x, y = F.pmod(time, F.lit(DAY_MICROSECONDS)), (F.col("signal_amplitude") * 100).cast("bigint")
    days = (
        telemetry.where(F.col("signal_time").isNotNull())
        .groupBy(*key, (time - x).alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.min("signal_time").alias("first"),
            F.max("signal_time").alias("last"),
            F.min(y).alias("low"),
            F.max(y).alias("high"),
            F.sum(_exact(x)).alias("x"),
            F.sum(_exact(y)).alias("y"),
            F.sum(_exact(x) * _exact(x)).alias("xx"),
            F.sum(_exact(x * y)).alias("xy"),
        )
    )
    first = F.min("first").over(Window.partitionBy(*key))
    shift = _exact(F.col("day") - F.unix_micros(first.cast("timestamp")))
    n = _exact(F.col("n"))
    moved = days.withColumn("shift", shift).select(
        *key, "n", "first", "last", "low", "high", "y",
        (F.col("x") + n * F.col("shift")).alias("x"),
        (F.col("xx") + 2 * F.col("shift") * F.col("x") + n * F.col("shift") * F.col("shift")).alias("xx"),
        (F.col("xy") + F.col("shift") * F.col("y")).alias("xy"),
    )
    groups = moved.groupBy(*key).agg(
        F.sum("n").alias("signals"),
        F.min("first").alias("first_signal_time"),
        F.max("last").alias("last_signal_time"),
        (F.min("low") == F.max("high")).alias("level"),
        *(F.sum(c).cast("double").alias(c) for c in ("x", "y", "xx", "xy")),
    )
    n = F.col("signals")
    slope = (n * F.col("xy") - F.col("x") * F.col("y")) / (n * F.col("xx") - F.col("x") * F.col("x")) * (DAY_MICROSECONDS / 100)
    return groups.where("first_signal_time < last_signal_time").select(
        *key,
        "signals",
        "first_signal_time",
        "last_signal_time",
        (F.col("y") / n / 100).alias("mean_amplitude"),
        F.when(F.col("level"), 0.0).otherwise(F.round(slope, 6)).alias("change_per_day"),
    )
