"""Change-data-capture of the CRM customers table: topic filter, decoding, versioning.

Messages carry ``(topic, kafka_partition, kafka_offset, msg_key, value, msg_ts)``. A value is a
flat customer row (with ``__deleted`` and sometimes ``op``) or a change envelope
``{before, after, op, source}``. Decoding is a pure column expression over ``from_json``; each
message is either a typed version or a reject with a reason, never both.

The version of a change is its log position (``seq`` = offset, then partition), not its arrival
time, so a late or replayed old change never beats a newer one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myolake.functions.text import json_object, try_cast
from myolake.operators.barrier import barrier
from myolake.schemas import DIM_COLUMNS

CUSTOMERS_TOPIC = "dbz.public.customers"

IMAGE_SCHEMA = (
    "id bigint, name string, email string, age string, gender string, country string, "
    "address string, phone string, op string, __deleted string"
)
CONNECT_DECIMAL_SCHEMA = "scale int, value string"

# Numeric text as JSON numbers or strings carry it: sign, digits, fraction, exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Columns the stored dimension keeps beyond the published ones, to order equal offsets.
SNAPSHOT_COLUMNS = DIM_COLUMNS + ("kafka_partition",)


def topic_messages(messages: DataFrame, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Messages of one topic as delivered, re-sent copies included; tombstones kept.

    Enough for newest-version-per-id work: a copy carries the same position and content as its
    original, so it cannot change which version wins, and skipping the de-duplication saves a
    shuffle of the whole log.
    """
    return messages.where(F.col("topic") == F.lit(topic)).select(
        "kafka_partition", "kafka_offset", "msg_key", "value", "msg_ts"
    )


def customer_messages(messages: DataFrame, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Messages of one topic, each (partition, offset) once; tombstones kept."""
    return topic_messages(messages, topic).dropDuplicates(["kafka_partition", "kafka_offset"])


def _signed_from_hex(h: Column) -> Column:
    """Decimal text of a big-endian two's-complement integer of any length, given as upper-case hex.

    The number is kept in base 10^9, lowest part first, and takes in six hex digits at a time.
    """
    base = F.lit(10**9)
    negative = h.rlike("^[89A-F]")
    # A negative number is -(complement + 1); the 1 goes to the last six digits.
    digits = F.when(negative, F.translate(h, "0123456789ABCDEF", "FEDCBA9876543210")).otherwise(h)
    padded = F.lpad(digits, (F.ceil(F.length(h) / 6) * 6).cast("int"), F.lit("0"))
    sixes = F.regexp_extract_all(padded, F.lit("(.{6})"), F.lit(1))
    chunks = F.transform(
        sixes,
        lambda six, i: F.conv(six, 16, 10).cast("bigint") + F.when(negative & (i == F.size(sixes) - 1), 1).otherwise(0),
    )

    def take_in(parts: Column, chunk: Column) -> Column:
        def step(state: Column, part: Column) -> Column:
            total = part * (1 << 24) + state["carry"]
            return F.struct(
                F.call_function("div", total, base).alias("carry"),
                F.concat(state["parts"], F.array(total % base)).alias("parts"),
            )

        start = F.struct(chunk.alias("carry"), F.array().cast("array<bigint>").alias("parts"))
        return F.aggregate(parts, start, step, lambda state: F.concat(state["parts"], F.array(state["carry"])))

    parts = F.aggregate(chunks, F.array().cast("array<bigint>"), take_in)
    text = F.array_join(F.transform(F.reverse(parts), lambda part: F.lpad(part.cast("string"), 9, "0")), "")
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), F.regexp_replace(text, "^0+(?=.)", ""))


# An age given as a number of more digits than a double keeps.
LONG_AGE = r'"age"\s*:\s*-?[0-9.]{16,}'
LONG_AGE_SCHEMA = "age decimal(5,2), before struct<age: decimal(5,2)>, after struct<age: decimal(5,2)>"


def classify_changes(customer_msgs: DataFrame, as_of: Column) -> DataFrame:
    """Decode every message: the typed version columns plus ``reject_reason`` (null when decoded)
    and ``is_tombstone``. Tombstones are neither versions nor rejects.

    Each stage parses one JSON level once and later stages refer to its columns, so the
    optimizer keeps one parse per value.
    """
    value = F.col("value")
    envelope = customer_msgs.select(
        "kafka_partition",
        "kafka_offset",
        "msg_ts",
        "value",
        json_object(value).alias("_fields"),
    )
    fields = F.col("_fields")
    is_envelope = F.coalesce(
        F.map_contains_key(fields, "before") | F.map_contains_key(fields, "after"), F.lit(False)
    )
    envelope_delete = F.coalesce(fields["op"] == "d", F.lit(False))
    image_text = F.when(is_envelope, F.when(envelope_delete, fields["before"]).otherwise(fields["after"])).otherwise(value)
    image = envelope.select(
        "kafka_partition",
        "kafka_offset",
        "msg_ts",
        "value",
        fields.isNotNull().alias("_is_object"),
        is_envelope.alias("_is_envelope"),
        envelope_delete.alias("_envelope_delete"),
        F.from_json(image_text, IMAGE_SCHEMA).alias("_img"),
        # As text, a number has passed through a double; one with more digits is read again as a decimal.
        F.when(value.rlike(LONG_AGE), F.from_json(value, LONG_AGE_SCHEMA)).alias("_long"),
    )
    age_text = F.trim(F.col("_img.age"))
    with_age = image.select(
        "*",
        age_text.alias("_age_text"),
        F.when(age_text.startswith("{"), F.from_json(age_text, CONNECT_DECIMAL_SCHEMA)).alias("_connect"),
    )
    unscaled_bytes = F.try_to_binary(F.col("_connect.value"), F.lit("base64"))
    with_bytes = with_age.select("*", F.hex(unscaled_bytes).alias("_hex"))
    scientific = F.concat(_signed_from_hex(F.col("_hex")), F.lit("E"), (-F.col("_connect.scale")).cast("string"))
    # Text goes to two places in one step, so no digit is rounded twice.
    exact = F.when(
        F.col("_connect").isNotNull(),
        F.when(F.col("_connect.scale").isNotNull() & (F.length("_hex") > 0), try_cast(scientific, "decimal(5,2)")),
    ).when(F.col("_age_text").rlike(NUMERIC_TEXT), try_cast(F.col("_age_text"), "decimal(5,2)"))
    long = F.col("_long")
    whole = F.when(~F.col("_is_envelope"), long["age"]).when(F.col("_envelope_delete"), long["before"]["age"]).otherwise(long["after"]["age"])
    exact = F.coalesce(F.when(F.col("_age_text").rlike(NUMERIC_TEXT), whole), exact)
    with_exact = with_bytes.select("*", exact.alias("_age_value"))

    img = F.col("_img")
    age = F.when(img["age"].isNull(), F.lit(0).cast("decimal(5,2)")).otherwise(F.col("_age_value"))
    flat_delete = F.coalesce(img["op"] == "d", F.lit(False)) | F.coalesce(img["__deleted"] == "true", F.lit(False))
    deleted = F.when(F.col("_is_envelope"), F.col("_envelope_delete")).otherwise(flat_delete)
    id_ok = F.coalesce(img["id"] > 0, F.lit(False))
    reason = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(~F.col("_is_object"), F.lit("not a JSON object"))
        .when(~id_ok, F.lit("image without a positive integer id"))
        .when(age.isNull(), F.lit("age is not a number or does not fit decimal(5,2)"))
    )
    classified = with_exact.select(
        "kafka_partition",
        "kafka_offset",
        "msg_ts",
        "value",
        F.col("value").isNull().alias("is_tombstone"),
        reason.alias("reject_reason"),
        img["id"].alias("id"),
        *[F.coalesce(img[c], F.lit("")).alias(c) for c in ("name", "email")],
        age.alias("age"),
        *[F.coalesce(img[c], F.lit("")).alias(c) for c in ("gender", "country", "address", "phone")],
        F.when(deleted, 1).otherwise(0).alias("is_deleted"),
        as_of.alias("updated_at"),
        F.col("kafka_offset").alias("seq"),
    )
    return barrier(classified)


def decoded_versions(classified: DataFrame) -> DataFrame:
    """Typed customer versions of the messages that decode."""
    return classified.where(~F.col("is_tombstone") & F.col("reject_reason").isNull()).select(
        "kafka_partition", *DIM_COLUMNS
    )


def timed_versions(classified: DataFrame) -> DataFrame:
    """Typed customer versions with the broker time of their message."""
    return classified.where(~F.col("is_tombstone") & F.col("reject_reason").isNull()).select(
        "kafka_partition", "msg_ts", *DIM_COLUMNS
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Messages with a value that cannot be decoded, with the reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "value", F.col("reject_reason").alias("reason")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: the version with the greatest ``seq``, then ``kafka_partition``.

    Deleted ids stay as flagged rows so a late older update cannot revive them. ``max_by`` is a
    mergeable aggregate: Spark reduces each id map-side before the shuffle.
    """
    payload = [c for c in SNAPSHOT_COLUMNS if c != "id"]
    best = F.max_by(F.struct(*payload), F.struct("seq", "kafka_partition"))
    return versions.groupBy("id").agg(best.alias("_v")).select("id", *[F.col(f"_v.{c}").alias(c) for c in payload])


def published(snapshot: DataFrame) -> DataFrame:
    """The dimension's published columns."""
    return snapshot.select(*DIM_COLUMNS)


def live_customers(dim: DataFrame) -> DataFrame:
    """Customers whose newest version is not a delete. The newest version decides first."""
    return dim.where(F.col("is_deleted") == 0)


def merge_snapshot(previous: DataFrame, log: DataFrame) -> DataFrame:
    """Next dimension snapshot: the previous snapshot upserted with a log of versions.

    Equal to ``latest_versions`` over everything ever merged, whatever the split: the previous
    snapshot is itself a set of versions, so the merge is a union followed by newest-per-id.
    Merging the same log twice changes nothing.
    """
    cols = list(SNAPSHOT_COLUMNS)
    return latest_versions(previous.select(*cols).unionByName(log.select(*cols)))


# Customer attributes compared between two states of the dimension, in column order.
COMPARED_COLUMNS = ("name", "email", "age", "gender", "country", "address", "phone")


def dimension_changes(timed: DataFrame, start: Column, end: Column) -> DataFrame:
    """Ids whose live dimension row differs between two moments of the change log.

    The dimension at a moment is the newest version per id (``seq``, then partition) among the
    messages the broker had received by then (``msg_ts <= moment``); an id is live when that
    version is not a delete. ``change`` is ``added`` (live at ``end`` only), ``removed`` (live at
    ``start`` only) or ``changed`` (live at both, attributes differ); ``changed_columns`` names the
    differing attributes in column order and is empty for the other two. ``seq_before`` and
    ``seq_after`` are the log positions of the versions each moment sees, null before an id's
    first version.

    One aggregation per id yields both states: each ``max_by`` ignores the versions after its
    moment (a null ordering), so both sides cost a single shuffle with map-side reduction and
    no join.
    """
    # Versions after ``end`` (or without a time) count for neither moment; drop them before the shuffle.
    flagged = timed.where(F.col("msg_ts") <= end).select(
        "id",
        F.struct(*COMPARED_COLUMNS, "is_deleted", "seq").alias("_v"),
        F.when(F.col("msg_ts") <= start, F.struct("seq", "kafka_partition")).alias("_by_start"),
        F.when(F.col("msg_ts") <= end, F.struct("seq", "kafka_partition")).alias("_by_end"),
    )
    states = flagged.groupBy("id").agg(
        F.max_by("_v", "_by_start").alias("_b"), F.max_by("_v", "_by_end").alias("_a")
    )
    before, after = F.col("_b"), F.col("_a")
    live_before = F.coalesce(before["is_deleted"] == 0, F.lit(False))
    live_after = F.coalesce(after["is_deleted"] == 0, F.lit(False))
    differing = F.filter(
        F.array(*[F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in COMPARED_COLUMNS]),
        lambda name: name.isNotNull(),
    )
    change = (
        F.when(live_after & ~live_before, F.lit("added"))
        .when(live_before & ~live_after, F.lit("removed"))
        .when(live_before & live_after & (F.size(differing) > 0), F.lit("changed"))
    )
    return (
        states.select(
            "id",
            change.alias("change"),
            F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            before["seq"].alias("seq_before"),
            after["seq"].alias("seq_after"),
        )
        .where(F.col("change").isNotNull())
    )
