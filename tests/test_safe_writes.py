"""Jobs that write, under empty feeds, wrong types, other writers, repeats and any order of arrival."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from routeprio import schemas
from routeprio.operators.call_table import call_table, merge_calls
from routeprio.plans import jobs
from routeprio.sources.store import CommitConflict, VersionedTable
from routeprio.sources.tables import Inputs, InputSchemaError, load_inputs
from routeprio.streaming import call_streams
from tests.test_edge_cases import AS_OF, LIVE_AT, build_inputs

# Made-up rows of the target: an agent-wide row, a routed row and a routed placeholder.
TARGET = [("41", "g", 3, LIVE_AT, "pilot", None), ("41", None, 2, LIVE_AT, "static", 1001), ("-1", None, 2, LIVE_AT, "x", 7)]


def _inputs(spark, empty: str | None = None) -> Inputs:
    frames = build_inputs(spark, scores41={"Fixe": 0.9}, skills41=["OR_FIXE"], target=TARGET)
    return Inputs.from_frames(spark, **{
        name: spark.createDataFrame([], schema) if name == empty else frames.table(name)
        for name, schema in schemas.INPUTS.items()})


@pytest.mark.parametrize("empty", [None, *schemas.INPUTS])
def test_refresh_publishes_and_counts_with_any_feed_empty(spark, tmp_path, empty):
    report = jobs.refresh(_inputs(spark, empty), str(tmp_path), AS_OF)
    rows = VersionedTable(spark, str(tmp_path), schemas.AGENT_PRIORITIES).read(report.version).collect()
    assert report.version == 1
    assert report.stage_rows["agent_priorities"] == len(rows)
    kept = [] if empty == "agent_priorities" else [TARGET[0]]
    fresh = [tuple(row) for row in rows if row["evaluator_instance"] == "default"]
    assert Counter(map(tuple, rows)) == Counter(kept + fresh)
    assert report.stage_rows["fresh_priority_rows"] == len(fresh)
    if empty is None:
        assert ("41", None, 0, LIVE_AT, "default", 1001) in fresh


def test_refresh_from_named_tables(spark, tmp_path):
    inputs = _inputs(spark)
    for name in schemas.INPUTS:
        inputs.table(name).createOrReplaceTempView(f"feed_{name}")
    named = Inputs.from_tables(spark, {name: f"feed_{name}" for name in schemas.INPUTS})
    read = [Counter(map(tuple, VersionedTable(spark, root, schemas.AGENT_PRIORITIES).read().collect()))
            for root in (str(tmp_path / "a"), str(tmp_path / "b"))
            if jobs.refresh(named if root.endswith("a") else inputs, root, AS_OF)]
    assert read[0] == read[1]
    with pytest.raises(InputSchemaError):
        Inputs.from_tables(spark, {"call_evals": "feed_vdn_routes"})


def test_another_writer_is_never_overwritten(spark, tmp_path, monkeypatch):
    store = VersionedTable(spark, str(tmp_path), schemas.AGENT_PRIORITIES)
    other = spark.createDataFrame(TARGET[:1], schemas.AGENT_PRIORITIES)
    plan = jobs.publish_ops.next_priority_table

    def meanwhile(*args):
        store.overwrite(other)
        return plan(*args)

    monkeypatch.setattr(jobs.publish_ops, "next_priority_table", meanwhile)
    with pytest.raises(CommitConflict):
        jobs.refresh(_inputs(spark), str(tmp_path), AS_OF)
    assert store.versions() == [1]
    assert [tuple(row) for row in store.read().collect()] == TARGET[:1]


def test_wrong_types_stop_a_job_on_every_run(spark, tmp_path):
    base, path = str(tmp_path), str(tmp_path / "vdn_routes.parquet")
    spark.createDataFrame([("u", 1)], schemas.VDN_ROUTES).write.parquet(path)
    assert load_inputs(spark, base).vdn_routes.count() == 1
    spark.createDataFrame([("u", 1)], "unit_name string, vdn long").write.mode("overwrite").parquet(path)
    with pytest.raises(InputSchemaError):
        load_inputs(spark, base).vdn_routes.count()
    zoned = spark.createDataFrame([(1, datetime(2024, 1, 1))], "unit_id long, activated_at timestamp")
    zoned.write.parquet(str(tmp_path / "unit_activations.parquet"))
    for name in ("unit_activations", "call_evals"):
        with pytest.raises(InputSchemaError):
            load_inputs(spark, base).table(name)


# Made-up deliveries, far out of arrival order and repeated; call 3 has no time.
CALLS = [(n, f"4{n % 3}", None if n == 3 else datetime(2024, 1, 1 + n % 9, n % 24), ["TLS", "tls", None][n % 3], n % 2, 1,
          datetime(2024, 1 + n % 5, 1 + n % 20)) for n in range(40)]


@pytest.fixture
def deliveries(spark, tmp_path):
    path = str(tmp_path / "in" / "call_evals.parquet")
    for n in range(4):
        rows = CALLS[n::4] + CALLS[:3]
        spark.createDataFrame(rows, schemas.CALL_EVALS).coalesce(1).write.mode("append").parquet(path)
    return str(tmp_path / "in")


@pytest.mark.parametrize("watermark", ["2000-01-01 00:00:00", "2024-03-05 00:00:00", "2100-01-01 00:00:00"])
def test_merge_holds_every_call_once_whatever_the_watermark(spark, deliveries, watermark):
    merged = jobs.incremental_call_merge(spark, deliveries, watermark).collect()
    assert Counter(map(tuple, merged)) == Counter(CALLS)


def test_merging_a_batch_again_commits_nothing(spark, tmp_path):
    table = call_table(spark, str(tmp_path))
    batch = spark.createDataFrame(CALLS, schemas.CALL_EVALS)
    assert [merge_calls(table, batch.where("call_id < 9")), merge_calls(table, batch), merge_calls(table, batch)] == [1, 2, 2]
    assert table.read().count() == len(CALLS)


def test_ingest_sets_invalid_calls_aside(spark, tmp_path):
    flags = [(1, 0), (2, 1), (3, None), (4, 7), (4, 7)]
    rows = [(call, "4", datetime(2024, 1, 1), "TLS", flag, 1, datetime(2024, 1, 1)) for call, flag in flags]
    for valid, name in ((2, "some"), (0, "none")):
        base, out = str(tmp_path / name), str(tmp_path / f"{name}_out")
        spark.createDataFrame(rows[2 - valid if valid else 2:], schemas.CALL_EVALS).write.parquet(f"{base}/call_evals.parquet")
        for _ in range(2):
            assert jobs.call_evals_ingest(spark, base, out).count() == valid
        quarantine = VersionedTable(spark, f"{out}/quarantine").read().collect()
        assert sorted(map(tuple, quarantine)) == [(3, "bad_unknown_agent"), (4, "bad_unknown_agent")]


def test_streams_do_not_depend_on_order_or_batches(spark, deliveries, tmp_path):
    days = Counter((call[2] and call[2].date(), call[3] and call[3].upper()) for call in CALLS)
    flagged = Counter(call[1] for call in CALLS if call[3] and call[3].upper() == "TLS" and call[4] == 1)
    for files in (None, 1):
        root = str(tmp_path / f"daily{files}")
        for _ in range(2):  # the second run resumes and finds nothing new
            found = call_streams.streaming_daily_sensor_counts(spark, deliveries, root=root, max_files_per_trigger=files)
            assert {(row["call_date"], row["sensor"]): row["calls"] for row in found.collect()} == days
        found = call_streams.streaming_unknown_callers(spark, deliveries, max_files_per_trigger=files)
        assert {row["agent_id"]: row["calls"] for row in found.collect()} == flagged
    late = spark.createDataFrame([(99, "4", datetime(2024, 1, 1), "IVR", 0, 1, datetime(2023, 1, 1))], schemas.CALL_EVALS)
    late.write.mode("append").parquet(os.path.join(deliveries, "call_evals.parquet"))
    found = call_streams.streaming_daily_sensor_counts(spark, deliveries, root=root)
    assert found.agg(F.sum("calls")).first()[0] == len(CALLS) + 1
