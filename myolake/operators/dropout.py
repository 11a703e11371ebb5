"""Estimate which patients are about to stop using their prosthesis.

The model learns from the past: as of several earlier dates, it compares what was known of each user then
with whether they were active in the time that followed. All of it lies before the cutoff.
"""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = timedelta(days=14)
# So many earlier dates are learned from, each one horizon before the next.
PAST_DATES = 4
FEATURES = ("silence", "pause_ratio", "recent_days", "earlier_days", "recent_signals", "rate")


def activity_periods(telemetry: DataFrame, cutoff: Column, horizon: timedelta = HORIZON) -> DataFrame:
    """Per user, figures of each horizon-long period before the cutoff, numbered back from it from 0.

    Rows without a time, of user 0 or from the cutoff on are left out. A user has at most one entry per
    period, however many signals.
    """
    before = F.unix_micros(cutoff.cast("timestamp")) - F.unix_micros(F.col("signal_time").cast("timestamp"))
    length = horizon // timedelta(microseconds=1)
    known = telemetry.where(F.col("signal_time").isNotNull() & (F.col("user_id") != 0) & (F.col("signal_time") < cutoff))
    days = known.groupBy("user_id", F.call_function("div", before - 1, F.lit(length)).alias("period"), F.to_date("signal_time")).agg(
        F.count("*").alias("signals"), F.min(before).alias("nearest"), F.max(before).alias("farthest"), F.max("signal_time").alias("last")
    )
    periods = days.groupBy("user_id", "period").agg(
        F.sum("signals").alias("signals"),
        F.count("*").alias("days"),
        F.min("nearest").alias("nearest"),
        F.max("farthest").alias("farthest"),
        F.max("last").alias("last"),
    )
    return periods.groupBy("user_id").agg(
        F.sum("signals").alias("signals"),
        F.max("last").alias("last_signal_time"),
        F.collect_list(F.struct("period", "signals", "days", "nearest", "farthest")).alias("periods"),
    )


def _as_of(users: DataFrame, date: Column, horizon: timedelta) -> DataFrame:
    """What was known of each user ``date`` horizons before the cutoff, and whether they then stopped."""
    dated = users.withColumn("date", date)
    known = F.filter("periods", lambda p: p["period"] >= F.col("date"))
    dated = dated.withColumn("known", known).where(F.size("known") > 0)
    day = timedelta(days=1) // timedelta(microseconds=1)
    age = F.col("date") * F.lit(horizon // timedelta(microseconds=1))

    def total(field: str, periods: Column) -> Column:
        return F.aggregate(periods, F.lit(0).cast("bigint"), lambda found, p: found + p[field])

    recent = F.filter("known", lambda p: p["period"] == F.col("date"))
    silence = (F.array_min(F.transform("known", lambda p: p["nearest"])) - age) / day
    tenure = (F.array_max(F.transform("known", lambda p: p["farthest"])) - age) / day
    active_days = total("days", F.col("known"))
    return dated.select(
        "user_id",
        "signals",
        "last_signal_time",
        F.log1p(silence).alias("silence"),
        # Silence compared with the user's usual pause between active days.
        F.log1p(silence * active_days / (tenure + 1)).alias("pause_ratio"),
        F.log1p(total("days", recent)).alias("recent_days"),
        F.log1p(active_days).alias("earlier_days"),
        F.log1p(total("signals", recent)).alias("recent_signals"),
        F.log(active_days / (tenure + 1)).alias("rate"),
        F.when(F.exists("periods", lambda p: p["period"] == F.col("date") - 1), 0.0).otherwise(1.0).alias("stopped"),
    )


def dropout_risk(users: DataFrame, horizon: timedelta = HORIZON, past_dates: int = PAST_DATES) -> DataFrame:
    """(user_id, signals, last_signal_time, risk): how likely it is that a user has no signal within the
    horizon after the cutoff.

    ``users`` come from ``activity_periods`` and are read several times, so they should be stored. Where
    the history is too short to learn from, every risk is one half.
    """
    spark = users.sparkSession
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = _as_of(users, F.explode(F.sequence(F.lit(1), F.lit(past_dates))), horizon).select(*FEATURES, "stopped")
    # One imagined user of either outcome keeps the estimate defined if all real ones did the same.
    imagined = spark.range(2).select(*(F.lit(0.0).alias(c) for c in FEATURES), F.col("id").cast("double").alias("stopped"))
    learner = LogisticRegression(labelCol="stopped", regParam=1e-3)
    model = learner.fit(vector.transform(past.unionByName(imagined)))
    rated = model.transform(vector.transform(_as_of(users, F.lit(0), horizon)))
    return rated.select("user_id", "signals", "last_signal_time", vector_to_array("probability")[1].alias("risk"))
