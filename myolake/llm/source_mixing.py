"""Mix document sources to target weights that change over the course of training.

Each source has a weight schedule over training time (0 to 1). Its integral sets how many words the
source supplies in all, and its running integral sets when: the words wanted up to a moment are
inverted to give every document copy its training position, and the mix is sorted by position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from myolake.llm.tables import written

# Documents of one source are ordered in groups of about this many rows, so that no task has to
# order a whole source.
GROUP_ROWS = 20_000
MAX_REPEATS = 3.0


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the characters 0x09 to 0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of the total size by weight, where
    no source supplies more than ``max_repeats`` times its size and what it cannot supply is shared
    among the others by weight.

    Taken in order of the level (limit over weight) at which they are full, the first source that
    stays below its limit gives the common level of all after it.
    """
    everything = Window.partitionBy()
    filling = everything.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("limit", max_repeats * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("left_words", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filling), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0)))
        .withColumn("level", F.col("left_words") / F.col("left_weight"))
        .withColumn("level", F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.col("weight") * F.col("level")))
        .drop("limit", "full_at", "left_words", "left_weight", "level")
    )


def schedule_weight(schedule: Column) -> Column:
    """Integral over training time of a schedule: weights at equally spaced times from 0 to 1,
    linear in between."""
    return F.aggregate(_step_areas(schedule), F.lit(0.0), lambda total, area: total + area) / (F.size(schedule) - 1)


def _step_areas(schedule: Column) -> Column:
    pairs = F.arrays_zip(
        F.slice(schedule, 1, F.size(schedule) - 1).alias("first"), F.slice(schedule, 2, F.size(schedule) - 1).alias("last")
    )
    return F.transform(pairs, lambda p: (p["first"] + p["last"]) / 2)


def training_time(done: Column, schedule: Column) -> Column:
    """The time at which a source with this schedule has supplied the share ``done`` of its words.

    The running integral is quadratic within a step; it is inverted in the step where it passes the
    wanted area.
    """
    last_step = F.size(schedule) - 2
    start = F.struct(F.lit(0).alias("step"), (done * schedule_weight(schedule) * (last_step + 1)).alias("rest"))
    at = F.aggregate(
        _step_areas(schedule),
        start,
        lambda s, area: F.when(
            (s["rest"] > area) & (s["step"] < last_step),
            F.struct((s["step"] + 1).alias("step"), (s["rest"] - area).alias("rest")),
        ).otherwise(s),
        lambda s: s["step"] + _time_within_step(s["rest"], F.get(schedule, s["step"]), F.get(schedule, s["step"] + 1)),
    )
    return at / (last_step + 1)


def _time_within_step(area: Column, first: Column, last: Column) -> Column:
    root = F.sqrt(F.greatest(first * first + 2 * (last - first) * area, F.lit(0.0)))
    return F.least(F.coalesce(2 * area / F.nullif(first + root, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))


def mix_sources(documents: DataFrame, schedules: DataFrame, max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Decide how often and when each document is read, ordered by first training position.

    ``documents`` has doc_id, source and text; ``schedules`` has one row (source, schedule) per
    source, the null source included. Returns one row per document: doc_id, source, size (words),
    source_size, target, taken (words read, repeats counted) and positions (training times from 0
    to 1, empty for a document that is left out, which sorts last).

    Within a source, documents follow a fixed random order that is repeated until the target is
    reached; a document is read when its middle word lies before the target, and one document per
    source is then added or left out if that comes closer. Null and empty texts have size 0. Documents of a source
    without a schedule are not in the result. Repeated rows are documents of their own.
    """
    sized = written(
        documents.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")), "document-sizes"
    )
    groups = max(1, -(-sized.count() // GROUP_ROWS))
    sized = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn("part", F.pmod("draw", F.lit(groups)))

    totals = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).drop("part_size")

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(
        sizes.join(schedules.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("weight", schedule_weight(F.col("schedule"))),
        max_repeats,
    )
    plan = parts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plan = plan.toDF(*[{"source": "of", "part": "of_part"}.get(c, c) for c in plan.columns])

    before = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size")
    middle = F.col("part_start") + F.col("before") - F.col("size") / 2
    copies = F.greatest(F.ceil((F.col("target") - F.col("middle")) / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    drawn = written(
        sized.withColumn("before", F.sum("size").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .withColumn("middle", middle)
        .withColumn("copies", F.coalesce(copies, F.lit(0)).cast("int"))
        .drop("of", "part", "of_part", "before", "part_start"),
        "document-draws",
    )
    return (
        _closest_fit(drawn, max_repeats)
        .withColumn(
            "positions",
            F.transform(
                F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>")),
                lambda copy: training_time(
                    F.least((copy * F.col("source_size") + F.col("middle")) / F.col("target"), F.lit(1.0)), F.col("schedule")
                ),
            ),
        )
        .select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "positions")
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )


def _closest_fit(drawn: DataFrame, max_repeats: float) -> DataFrame:
    """Read one document per source once more or once less where that brings the source nearer to
    its target; in a small source one long document at the cut can be a large share."""
    gaps = drawn.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    gaps = gaps.withColumnRenamed("source", "of")
    drawn = drawn.join(gaps, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    change = F.signum("gap").cast("int")
    fits = (F.col("copies") + change).between(0, int(max_repeats)) & (F.col("size") > 0)
    miss = F.abs(F.abs("gap") - F.col("size"))
    chosen = (
        drawn.where(fits & (miss < F.abs("gap")))
        .groupBy("source")
        .agg(F.min_by("doc_id", F.struct(miss, "draw", "doc_id")).alias("changed"))
        .withColumnRenamed("source", "of")
    )
    return (
        drawn.join(chosen, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("copies", F.col("copies") + F.when(F.col("doc_id").eqNullSafe(F.col("changed")) & fits, change).otherwise(0))
        .drop("of", "changed", "gap")
    )


def rotating_schedules(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, schedule) for the sources in code-point order, the null source last: the weights
    in turn. Sources of above-average weight fade from 1.5 to 0.5 times their weight during
    training, and the others grow in their place."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    fades = F.col("weight") > sum(weights) / len(weights)
    return (
        documents.select("source").distinct()
        .withColumn("weight", weight)
        .select(
            "source",
            F.when(fades, F.array(F.col("weight") * 1.5, F.col("weight") * 0.5))
            .otherwise(F.array(F.col("weight") * 0.5, F.col("weight") * 1.5)).alias("schedule"),
        )
    )


def mixed_documents(documents: DataFrame, schedules: DataFrame, key: str) -> DataFrame:
    """The rows of ``documents`` in training order, each as often as the mix reads it, with the
    ``training_position`` (0 to 1) of every copy. ``key`` is a column that is unique per row, as
    doc_ids can repeat or be null."""
    read = mix_sources(documents.select(F.col(key).alias("doc_id"), "source", "text"), schedules).where("taken > 0")
    plan = read.select(F.col("doc_id").alias(key), F.explode("positions").alias("training_position"))
    return documents.join(plan, key).orderBy("training_position", key).select(*documents.columns, "training_position")
