"""Release telemetry for research without revealing whose it is."""

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myolake.functions.text import strip_space
from myolake.operators.barrier import barrier
from myolake.operators.sizing import ROWS_PER_TASK, tasks_for

TRAITS = ("age_band", "gender", "country")
# A combination of traits is shown only if at least this many patients share it.
SHARED_BY = 10


def pseudonyms(user_id: Column, secret: bytes) -> Column:
    """A keyed digest of each id, the same under the same secret.

    The secret goes to the tasks inside the function and so appears in no query plan or event log.
    """

    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest())

    return digest(user_id)


def research_rows(telemetry: DataFrame, live_dim: DataFrame, secret: bytes, shared_by: int = SHARED_BY) -> DataFrame:
    """Every signal of a live customer under a pseudonym, with the time since their first signal.

    Customers whose traits fewer than ``shared_by`` exported customers share are shown without any trait.
    If there are fewer than ``shared_by`` of these in all, their signals are left out.

    Signals are dealt to tasks of about the same size, in which they can be sorted. Customers with more
    signals than one task should hold have them in several parts.
    """
    first = telemetry.groupBy("user_id").agg(F.min("signal_time").alias("_first"), F.count("*").alias("_signals"))
    parts = F.ceil(F.col("_signals") / ROWS_PER_TASK)
    customers = live_dim.select(
        F.col("id").alias("user_id"),
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        *(F.lower(strip_space(F.col(c))).alias(c) for c in ("gender", "country")),
    ).join(first, "user_id")
    groups = customers.groupBy(*TRAITS).agg(F.count("*").alias("_members"))
    masked = F.coalesce(groups.where(F.col("_members") < shared_by).agg(F.sum("_members")).scalar(), F.lit(0))
    shown = F.col("_members") >= shared_by
    released = (
        customers.join(groups, list(TRAITS))
        .where(shown | (masked >= shared_by))
        .select("user_id", "_first", parts.alias("_parts"), *(F.when(shown, F.col(c)).alias(c) for c in TRAITS))
        .withColumn("pseudonym", pseudonyms(F.col("user_id"), secret))
    )
    every_part = barrier(released).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    busy = first.where(parts > 1).select("user_id", parts.alias("_of"))
    part = F.pmod(F.xxhash64(*telemetry.columns), F.coalesce("_of", F.lit(1)))
    dealt = telemetry.join(F.broadcast(busy), "user_id", "left").withColumn("_part", part)
    tasks = tasks_for(telemetry)
    dealt, every_part = (rows.repartition(tasks, "user_id", "_part") for rows in (dealt, every_part))
    since = F.unix_micros(F.col("signal_time").cast("timestamp")) - F.unix_micros(F.col("_first").cast("timestamp"))
    return dealt.join(every_part, ["user_id", "_part"]).select(
        "pseudonym",
        *TRAITS,
        "prosthesis_type",
        "muscle_group",
        "signal_frequency",
        "signal_duration",
        "signal_amplitude",
        F.call_function("div", since, F.lit(1_000_000)).alias("seconds_since_first"),
    )
