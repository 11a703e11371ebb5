"""Streams equal their batch jobs for any batching, across restarts and replayed batches."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from compare import diff, spark_rows
from myolake.functions.times import as_of_literal
from myolake.operators import cdc
from myolake.plans import summary as summary_plan
from myolake.plans import table_jobs
from myolake.schemas import CRM_CDC_MESSAGES, EMG_READINGS
from myolake.sources.tables import read_table
from myolake.streaming import cdc_dimension, enrich
from myolake.streaming import user_summary as summary_stream

AS_OF = "2024-04-01 00:00:00"


def _split_table(tables_dir, name, folder, parts):
    """Write the table's rows, in stored order, as ``parts`` consecutive Parquet files."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        files.append((path, table.slice(i * step, step)))
    return files


def _write(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


def test_dimension_stream_equals_batch_across_restart(spark, tables_odd, tmp_path):
    source = tmp_path / "messages"
    source.mkdir()
    files = _split_table(tables_odd, "crm_cdc_messages", source, 6)
    state = str(tmp_path / "state")

    _write(files[:2])
    stream = cdc_dimension.message_stream(spark, str(source), max_files_per_trigger=1)
    cdc_dimension.run_customer_dimension(spark, stream, state, AS_OF).awaitTermination()
    partial = cdc_dimension.read_dimension(spark, state).count()
    assert partial > 0

    _write(files[2:])
    stream = cdc_dimension.message_stream(spark, str(source), max_files_per_trigger=2)
    cdc_dimension.run_customer_dimension(spark, stream, state, AS_OF).awaitTermination()

    streamed = spark_rows(cdc_dimension.read_dimension(spark, state))
    batch = spark_rows(table_jobs.dim_latest_version(spark, tables_odd, AS_OF))
    assert diff(streamed, batch) == ([], [])
    assert len(streamed) == len(batch)

    rejects = cdc_dimension.read_rejects(spark, state)
    assert rejects.count() == table_jobs.cdc_rejects(spark, tables_odd, AS_OF).count()


def test_replayed_batch_leaves_dimension_unchanged(spark, tables_odd, tmp_path):
    messages = read_table(spark, tables_odd, "crm_cdc_messages")
    first = messages.where("kafka_offset < 300")
    second = messages.where("kafka_offset >= 300")
    sink = cdc_dimension.CustomerDimensionSink(spark, str(tmp_path / "state"), AS_OF)
    sink(first, 0)
    sink(second, 1)
    once = spark_rows(cdc_dimension.read_dimension(spark, str(tmp_path / "state")))
    sink(second, 1)
    twice = spark_rows(cdc_dimension.read_dimension(spark, str(tmp_path / "state")))
    assert sorted(once) == sorted(twice)


def test_other_topics_change_nothing(spark, tmp_path):
    rows = [
        ("dbz.public.customers", 0, 1, '{"id": 1}', '{"id": 1, "name": "a"}', dt.datetime(2024, 1, 1)),
        ("dbz.public.orders", 0, 2, '{"id": 1}', '{"id": 1, "name": "order"}', dt.datetime(2024, 1, 1)),
        ("dbz.public.customers", 0, 3, '{"id": 1}', None, dt.datetime(2024, 1, 1)),
    ]
    batch = spark.createDataFrame(rows, CRM_CDC_MESSAGES)
    sink = cdc_dimension.CustomerDimensionSink(spark, str(tmp_path / "state"), AS_OF)
    sink(batch, 0)
    dim = cdc_dimension.read_dimension(spark, str(tmp_path / "state")).collect()
    assert [(r["id"], r["name"], r["seq"]) for r in dim] == [(1, "a", 1)]


def test_summary_stream_equals_batch_across_restart(spark, tables_odd, tmp_path):
    source = tmp_path / "telemetry"
    source.mkdir()
    files = _split_table(tables_odd, "emg_readings", source, 5)
    state = str(tmp_path / "state")
    _write(files[:3])
    stream = summary_stream.telemetry_stream(spark, str(source), max_files_per_trigger=1)
    summary_stream.run_partials(spark, stream, state).awaitTermination()
    _write(files[3:])
    stream = summary_stream.telemetry_stream(spark, str(source), max_files_per_trigger=1)
    summary_stream.run_partials(spark, stream, state).awaitTermination()

    live = table_jobs.dim_live_customers(spark, tables_odd, AS_OF)
    streamed = spark_rows(summary_stream.read_summary(spark, state, live))
    batch = spark_rows(table_jobs.user_summary(spark, tables_odd, AS_OF))
    assert len(streamed) == len(batch)
    assert diff(streamed, batch) == ([], [])


def test_signal_before_its_customer(spark, tmp_path):
    telemetry = spark.createDataFrame(
        [(5, "arm", "Biceps", 100, 1000, Decimal("1.50"), dt.datetime(2024, 1, 1))], EMG_READINGS
    )
    sink = summary_stream.PartialsSink(spark, str(tmp_path / "state"))
    from myolake.operators import telemetry as tel

    sink(tel.muscle_partials(telemetry), 0)
    sink(tel.muscle_partials(telemetry), 0)
    empty_dim = spark.createDataFrame([], "id bigint, name string, age decimal(5,2), gender string, email string, country string, is_deleted int")
    assert summary_stream.read_summary(spark, str(tmp_path / "state"), empty_dim).count() == 0
    dim = spark.createDataFrame([(5, "Ann", Decimal("30"), "F", "a@x", "NA", 0)], empty_dim.schema)
    rows = summary_stream.read_summary(spark, str(tmp_path / "state"), dim).collect()
    assert len(rows) == 1 and rows[0]["total_signals"] == 1 and rows[0]["muscle_usage_count_raw"] == ["Biceps"]
    # The enrichment stream, by contrast, joins on arrival: that signal found no customer.
    dropped = summary_plan.user_summary(telemetry, empty_dim)
    assert dropped.count() == 0


def test_enrichment_sees_dimension_of_its_moment(spark, tmp_path):
    telemetry = spark.createDataFrame(
        [(5, "arm", "Biceps", 100, 1000, Decimal("1.50"), dt.datetime(2024, 1, 1))], EMG_READINGS
    )
    dims = [spark.createDataFrame([], "id bigint, name string, age decimal(5,2), gender string, email string, country string, is_deleted int")]
    sink = enrich.EnrichSink(lambda ids: dims[0], str(tmp_path / "out"))
    sink(telemetry, 0)
    dims[0] = spark.createDataFrame([(5, "Ann", Decimal("30"), "F", "a@x", "NA", 0)], dims[0].schema)
    sink(telemetry, 1)
    out = enrich.read_enriched(spark, str(tmp_path / "out")).collect()
    assert len(out) == 1 and out[0]["name"] == "Ann"


def test_decoded_versions_split_anywhere_merge_to_the_same_dimension(spark, tables_odd):
    versions = cdc.decoded_versions(
        cdc.classify_changes(cdc.customer_messages(read_table(spark, tables_odd, "crm_cdc_messages")), as_of_literal(AS_OF))
    ).cache()
    whole = spark_rows(cdc.published(cdc.latest_versions(versions)))
    for k in (0, 150, 1200, 10**9):
        prev = cdc.latest_versions(versions.where(f"seq < {k}"))
        merged = cdc.published(cdc.merge_snapshot(prev, versions.where(f"seq >= {k}")))
        assert diff(spark_rows(merged), whole) == ([], []), k
    versions.unpersist()


def test_compaction_and_replays_keep_the_dimension(spark, tables_odd, tmp_path):
    messages = read_table(spark, tables_odd, "crm_cdc_messages")
    bounds = [0, 200, 400, 700, 1000, 10**9]
    batches = [messages.where(f"kafka_offset >= {lo} AND kafka_offset < {hi}") for lo, hi in zip(bounds, bounds[1:])]
    state = str(tmp_path / "state")
    sink = cdc_dimension.CustomerDimensionSink(spark, state, AS_OF, compact_every=2)
    for i, b in enumerate(batches):
        sink(b, i)
    sink(batches[3], 3)
    sink(batches[2], 2)
    got = spark_rows(cdc_dimension.read_dimension(spark, state))
    want = spark_rows(table_jobs.dim_latest_version(spark, tables_odd, AS_OF))
    assert len(got) == len(want) and diff(got, want) == ([], [])
    snapshots = cdc_dimension.dimension_table(spark, state).snapshots.latest()
    assert snapshots is not None and snapshots[0] == 3
    # Reading only some ids (some unknown) gives exactly the whole dimension's rows for them.
    ids = spark.createDataFrame([(i,) for i in list(range(1, 60, 3)) + [10**9]], "id bigint")
    narrowed = spark_rows(cdc_dimension.read_dimension(spark, state, ids))
    full = spark_rows(cdc_dimension.read_dimension(spark, state).join(ids, "id", "left_semi"))
    assert narrowed and diff(narrowed, full) == ([], [])


def test_summary_partials_compact(spark, tables_odd, tmp_path):
    from myolake.operators import telemetry as tel

    readings = read_table(spark, tables_odd, "emg_readings")
    state = str(tmp_path / "state")
    sink = summary_stream.PartialsSink(spark, state, compact_every=2)
    a, b, c = readings.randomSplit([0.3, 0.3, 0.4], seed=3)
    sink(tel.muscle_partials(a), 0)
    sink(tel.muscle_partials(a.unionByName(b)), 1)
    sink(tel.muscle_partials(a.unionByName(b).unionByName(c)), 2)
    sink(tel.muscle_partials(a.unionByName(b)), 1)
    got = spark_rows(summary_stream.read_partials(spark, state))
    want = spark_rows(tel.muscle_partials(readings))
    assert len(got) == len(want) and diff(got, want) == ([], [])


def test_topic_filter_delivers_each_message_once(spark, tables_odd, tmp_path):
    from myolake.streaming import topic_filter

    source = tmp_path / "messages"
    source.mkdir()
    files = _split_table(tables_odd, "crm_cdc_messages", source, 4)
    root = str(tmp_path / "topic")
    _write(files[:2])
    topic_filter.run_topic_filter(spark, cdc_dimension.message_stream(spark, str(source), 1), root).awaitTermination()
    _write(files[2:])
    topic_filter.run_topic_filter(spark, cdc_dimension.message_stream(spark, str(source), 1), root).awaitTermination()
    sink = topic_filter.DeliveredMessagesSink(spark, root)
    sink(read_table(spark, tables_odd, "crm_cdc_messages"), 4)
    got = spark_rows(topic_filter.read_delivered(spark, root))
    want = spark_rows(cdc.customer_messages(read_table(spark, tables_odd, "crm_cdc_messages")))
    assert len(got) == len(want) and diff(got, want) == ([], [])
    offsets = topic_filter.consumed_offsets(spark, root).collect()
    assert sum(r["messages"] for r in offsets) == len(want)


def test_newest_partials_take_whole_rows(spark):
    t = dt.datetime(2024, 1, 1)
    base = spark.createDataFrame(
        [(1, "Biceps", 3, 2, 30, Decimal("1.50"), 90, t, 0), (2, "", 1, 1, 5, Decimal("0.10"), 7, t, 0)],
        summary_stream.STORED_PARTIALS,
    )
    increments = spark.createDataFrame(
        [
            # The newest row of a key wins whole, its null time included.
            (1, "Biceps", 5, 2, 50, Decimal("2.00"), 80, None, 3),
            # A replayed batch repeats the same cumulative row.
            (1, "Biceps", 5, 2, 50, Decimal("2.00"), 80, None, 3),
            (1, "Triceps", 1, 0, 4, Decimal("0.20"), 10, None, 2),
        ],
        summary_stream.STORED_PARTIALS,
    )
    got = {(r["user_id"], r["muscle_group"]): tuple(r)[2:] for r in summary_stream._newest_partials(base, increments).collect()}
    assert got == {
        (1, "Biceps"): (5, 2, 50, Decimal("2.00"), 80, None, 3),
        (1, "Triceps"): (1, 0, 4, Decimal("0.20"), 10, None, 2),
        (2, ""): (1, 1, 5, Decimal("0.10"), 7, t, 0),
    }
