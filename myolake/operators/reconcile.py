"""Find the customers on whom two copies of the customer table disagree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.operators.cdc import COMPARED_COLUMNS

# Ids that share a digest.
RANGE_IDS = 1000


def _comparable(customers: DataFrame, *more: str) -> DataFrame:
    """Customers with null text as '' and a null age as 0.00, which both copies mean alike."""
    return customers.select(
        "id",
        F.expr(f"id div {RANGE_IDS}").alias("_range"),
        *(F.coalesce(c, F.lit(0).cast("decimal(5,2)") if c == "age" else F.lit("")).alias(c) for c in COMPARED_COLUMNS),
        *more,
    )


def _digests(customers: DataFrame, name: str) -> DataFrame:
    """A 128-bit digest of the rows of each id range, whatever their order."""
    row = [F.xxhash64(F.lit(salt), "id", *COMPARED_COLUMNS) for salt in (1, 2)]
    return customers.groupBy("_range").agg(F.struct(F.count("*"), *(F.bit_xor(h) for h in row)).alias(name))


def reconcile_customers(extract: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per id on which the CRM extract and the dimension disagree: id, status, differing_columns.

    Most ranges of ids agree whole, which a digest per range shows. Only the rows of the others are
    joined. ``dimension`` is read twice, so it should be a stored table, not the plan that builds it.
    Customers that the dimension keeps as deleted and the extract lacks agree.
    """
    crm, captured = _comparable(extract), _comparable(dimension, "is_deleted")
    ranges = _digests(crm, "_crm").join(_digests(captured.where("is_deleted = 0"), "_captured"), "_range", "full")
    differing = ranges.where(~F.col("_crm").eqNullSafe(F.col("_captured"))).select("_range")

    crm, captured = (side.join(differing, "_range", "left_semi").drop("_range") for side in (crm, captured))
    both = crm.select("id", F.struct(*COMPARED_COLUMNS).alias("_crm")).join(
        captured.select("id", F.struct(*COMPARED_COLUMNS).alias("_captured"), "is_deleted"), "id", "full"
    )
    columns = F.filter(
        F.array(*(F.when(F.col(f"_crm.{c}") != F.col(f"_captured.{c}"), F.lit(c)) for c in COMPARED_COLUMNS)), lambda c: c.isNotNull()
    )
    status = (
        F.when(F.col("is_deleted").isNull(), "not_captured")
        .when(F.col("_crm").isNull(), F.when(F.col("is_deleted") == 0, "not_in_crm"))
        .when(F.col("is_deleted") == 1, "deleted")
        .when(F.size(columns) > 0, "different")
    )
    none = F.array().cast("array<string>")
    return both.select("id", status.alias("status"), F.when(status == "different", columns).otherwise(none).alias("differing_columns")).where(
        "status is not null"
    )
