"""Per-user signal summary of live customers.

Aggregate first, then join: the telemetry is reduced to (user, muscle) partials and per-user
figures before it meets the dimension, which is unique on ``id`` so the order is exact. The same
finishing step serves the streaming summary, whose state holds the same partials.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.operators import telemetry as tel


def summary_from_partials(partials: DataFrame, live_dim: DataFrame) -> DataFrame:
    stats = tel.user_rollup(partials)
    dim = live_dim.select(F.col("id").alias("user_id"), "name", "age", "gender", "email", "country")
    joined = stats.join(dim, "user_id", "inner")
    return joined.select(
        "user_id",
        "name",
        "age",
        "gender",
        "email",
        "country",
        F.col("signal_rows").alias("total_signals"),
        "avg_signal_duration_sec",
        "avg_signal_amplitude",
        "max_frequency",
        "last_signal_time",
        tel.raw_muscle_list(F.col("muscles")).alias("muscle_usage_count_raw"),
        tel.distinct_muscles(F.col("muscles")).alias("unique_muscles_used"),
        F.col("signal_rows").alias("muscle_usage_count"),
    )


def user_summary(telemetry: DataFrame, live_dim: DataFrame) -> DataFrame:
    return summary_from_partials(tel.muscle_partials(telemetry), live_dim)
