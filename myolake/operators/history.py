"""Customers as they were at any past time, and usage counted where they lived then."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myolake.functions.text import strip_space
from myolake.operators.barrier import barrier
from myolake.operators.cdc import COMPARED_COLUMNS

LOG_ORDER = ("seq", "kafka_partition")


def customer_history(timed: DataFrame) -> DataFrame:
    """Every version of every customer with the period in which it was in force.

    ``timed`` are decoded versions with their broker time; re-sent copies count once. Versions follow
    the log. Broker times can run against it, so a version holds from the latest time seen up to it,
    which keeps an id's periods free of gaps and overlaps. A version that was overtaken at once has an
    empty period.
    """
    by_log = Window.partitionBy("id").orderBy(*LOG_ORDER)
    versions = timed.dropDuplicates(["kafka_partition", "seq"]).select(
        "*",
        F.row_number().over(by_log).cast("bigint").alias("version"),
        F.max("msg_ts").over(by_log.rowsBetween(Window.unboundedPreceding, 0)).alias("valid_from"),
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.withColumn("valid_to", valid_to).select(
        "id", "version", "valid_from", "valid_to", *COMPARED_COLUMNS, "is_deleted", "seq"
    )


def residences(history: DataFrame) -> DataFrame:
    """Per customer, where they lived from when on: (user_id, places), in order of time.

    Versions that change neither the country nor the deletion mark add no place.
    """
    place = F.struct(F.lower(strip_space(F.col("country"))).alias("country"), "is_deleted")
    before = F.lag("place").over(Window.partitionBy("id").orderBy("version"))
    moves = history.withColumn("place", place).withColumn("before", before).where(~F.col("place").eqNullSafe(F.col("before")))
    return moves.groupBy(F.col("id").alias("user_id")).agg(
        F.array_sort(F.collect_list(F.struct("version", "valid_from", "place"))).alias("places")
    )


def usage_by_country(telemetry: DataFrame, history: DataFrame) -> DataFrame:
    """Active patients and signals per month, country and device type, with the totals of every subset
    of the three; a column that is summed over is null.

    A signal counts in the country where its patient lived at that time, or first lived if it is older
    than the customer's first version. Signals of unknown and then deleted customers are left out. Each
    signal meets one row of its customer, so no signal is multiplied and a very active user's signals
    can be split over tasks.
    """
    signals = telemetry.where(F.col("signal_time").isNotNull()).select("user_id", "prosthesis_type", "signal_time")
    then = F.filter("places", lambda p: p["valid_from"] <= F.col("signal_time"))
    place = F.coalesce(F.try_element_at(then, F.lit(-1)), F.get("places", F.lit(0)))["place"]
    placed = signals.join(barrier(residences(history)), "user_id").withColumn("place", place).where("place.is_deleted = 0")
    per_user = placed.groupBy(
        F.trunc("signal_time", "month").alias("month"), F.col("place.country").alias("country"), "prosthesis_type", "user_id"
    ).agg(F.count("*").alias("signals"))
    return per_user.cube("month", "country", "prosthesis_type").agg(
        F.count_distinct("user_id").alias("patients"), F.sum("signals").alias("signals")
    )
