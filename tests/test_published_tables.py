"""Published priority tables: replaced by name, corrected, cleaned up, and updated by a stream."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

import pytest

from routeprio import schemas
from routeprio.plans import jobs
from routeprio.sources.named_table import NamedTable
from routeprio.sources.store import CommitConflict, VersionedTable
from routeprio.sources.tables import Inputs
from routeprio.streaming import call_streams
from tests.test_edge_cases import AS_OF, LIVE_AT, build_inputs

# Made-up rows of the target: an agent-wide row, a routed row and a routed placeholder.
TARGET = [("41", "g", 3, LIVE_AT, "pilot", None), ("41", None, 2, LIVE_AT, "static", 1001), ("-1", None, 2, LIVE_AT, "x", 7)]


def rows_of(frame) -> Counter:
    return Counter(map(tuple, frame.select(*schemas.PRIORITY_COLUMNS).collect()))


def make_inputs(spark) -> Inputs:
    return build_inputs(spark, scores41={"Fixe": 0.9}, skills41=["OR_FIXE"], no_routes_for=("Mobile",), target=TARGET)


@pytest.fixture
def names(spark, tmp_path):
    database = f"routing_{tmp_path.name}".replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
    inputs = make_inputs(spark)
    for name in schemas.INPUTS:
        inputs.table(name).write.format("parquet").saveAsTable(f"{database}.{name}")
    yield {name: f"{database}.{name}" for name in schemas.INPUTS}
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_refresh_replaces_the_table_under_its_name(spark, tmp_path, names):
    expected = jobs.refresh(make_inputs(spark), str(tmp_path / "other"), AS_OF)
    assert jobs.refresh_tables(spark, names, AS_OF) == expected.stage_rows
    target = spark.table(names["agent_priorities"])
    once = rows_of(target)
    assert once == rows_of(VersionedTable(spark, str(tmp_path / "other"), schemas.AGENT_PRIORITIES).read())
    jobs.refresh_tables(spark, names, AS_OF)
    # Fresh rows without a VDN come again; readers who planned before still read the state they saw.
    twice = rows_of(spark.table(names["agent_priorities"]))
    assert twice - once == Counter({row: count for row, count in once.items() if row[5] is None and row != TARGET[0]})
    assert spark.table(names["agent_priorities"]).schema == target.schema


def test_a_failed_or_overtaken_run_leaves_the_named_table(spark, names, monkeypatch):
    table = names["agent_priorities"]
    with pytest.raises(ValueError):
        jobs.refresh_tables(spark, names, None)
    with pytest.raises(ValueError):
        jobs.refresh_tables(spark, {"agent_priorities": table}, AS_OF)
    plan = jobs.publish_ops.next_priority_table

    def broken(*args):
        raise RuntimeError("stopped")

    def meanwhile(*args):
        spark.createDataFrame(TARGET[:1], schemas.AGENT_PRIORITIES).write.insertInto(table)
        return plan(*args)

    monkeypatch.setattr(jobs.publish_ops, "next_priority_table", broken)
    with pytest.raises(RuntimeError):
        jobs.refresh_tables(spark, names, AS_OF)
    assert rows_of(spark.table(table)) == Counter(TARGET)
    monkeypatch.setattr(jobs.publish_ops, "next_priority_table", meanwhile)
    with pytest.raises(CommitConflict):
        jobs.refresh_tables(spark, names, AS_OF)
    assert rows_of(spark.table(table)) == Counter([*TARGET, TARGET[0]])


def test_a_switch_left_undone_is_finished_by_the_next_run(spark, names, monkeypatch):
    table = NamedTable(spark, names["agent_priorities"])
    state = table.state()
    folder = table.write(spark.createDataFrame(TARGET[:1], schemas.AGENT_PRIORITIES))
    other = table.write(spark.createDataFrame(TARGET[1:], schemas.AGENT_PRIORITIES))
    with monkeypatch.context() as stopped:
        stopped.setattr(NamedTable, "_point_to", lambda self, folder: None)
        table.switch(folder, state)
    assert rows_of(spark.table(table.name)) == Counter(TARGET)
    with pytest.raises(CommitConflict):  # a run that had read the same state comes too late
        table.switch(other, state)
    table.state()
    assert rows_of(spark.table(table.name)) == Counter(TARGET[:1])


def test_redo_leaves_nothing_of_a_bad_run(spark, tmp_path):
    good = make_inputs(spark)
    bad = Inputs.from_frames(spark, **{name: spark.createDataFrame([], schema) if name == "agent_skills" else good.table(name)
                                       for name, schema in schemas.INPUTS.items()})
    with pytest.raises(ValueError):
        jobs.refresh(good, str(tmp_path / "none"), AS_OF, redo=True)
    root, clean = str(tmp_path / "a"), str(tmp_path / "b")
    expected = []
    for _ in range(2):
        table = VersionedTable(spark, clean, schemas.AGENT_PRIORITIES).read(jobs.refresh(good, clean, AS_OF).version)
        expected.append(rows_of(table))
    store = VersionedTable(spark, root, schemas.AGENT_PRIORITIES)
    for before in range(2):  # first on the input table, then on a published one
        jobs.refresh(bad, root, AS_OF)
        assert rows_of(store.read()) != expected[before]
        for _ in range(2):
            jobs.refresh(good, root, AS_OF, redo=True)
            assert rows_of(store.read()) == expected[before]


def test_clean_up_keeps_the_newest_and_can_stop_midway(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    table = VersionedTable(spark, root, schemas.AGENT_PRIORITIES, "vdn")
    frame = spark.createDataFrame([row for row in TARGET if row[5]], schemas.AGENT_PRIORITIES)
    for _ in range(3):
        table.overwrite(frame)
    table.replace_partitions(frame.where("vdn = 7"))  # shares the other folder with the version before
    table.write(frame)  # never committed
    with pytest.raises(ValueError):
        table.clean_up(0)
    assert table.versions() == [1, 2, 3, 4]
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "_names", lambda self, folder: 1 / 0 if folder.startswith("data") else sorted(
            os.listdir(f"{root}/{folder}")))
        with pytest.raises(ZeroDivisionError):
            table.clean_up(1)
    assert rows_of(table.read()) == rows_of(frame)
    for _ in range(2):
        table.clean_up(1)
        assert table.versions() == [4]
        assert rows_of(table.read()) == rows_of(frame)
        left = [part for write in os.listdir(f"{root}/data") for part in os.listdir(f"{root}/data/{write}") if "=" in part]
        assert sorted(left) == ["vdn=1001", "vdn=7"]


def test_stream_places_agents_once_whatever_the_batches(spark, tmp_path):
    inputs = build_inputs(spark, skills41=["OR_FIXE", "METAL_MOBILE"], no_routes_for=("Mobile",), target=TARGET)
    base = str(tmp_path / "in")
    for name in schemas.INPUTS:
        inputs.table(name).write.parquet(f"{base}/{name}.parquet")
    call = inputs.call_evals.first()
    for later in range(3):
        again = spark.createDataFrame([(later, *call[1:2], call[2] + timedelta(days=later), *call[3:])], schemas.CALL_EVALS)
        again.coalesce(1).write.mode("append").parquet(f"{base}/call_evals.parquet")
    expected = Counter([TARGET[0], TARGET[2], ("41", None, 1, LIVE_AT, "default", 1001), ("41", None, 3, LIVE_AT, "default", None)])
    for files in (None, 1):
        root = str(tmp_path / f"stream{files}")
        for _ in range(2):  # the second run resumes and finds nothing new
            found = call_streams.streaming_priority_updates(spark, base, root=root, max_files_per_trigger=files)
            assert rows_of(found) == expected


def test_refreshing_changed_agents_equals_a_full_refresh(spark, tmp_path, monkeypatch):
    first = build_inputs(spark, scores41={"Fixe": 0.9}, skills41=["OR_FIXE"], no_routes_for=("Mobile",), target=TARGET)
    tables = {name: [tuple(row) for row in first.table(name).collect()] for name in schemas.INPUTS}
    call = tables["call_evals"][0]
    # Agent 42 becomes known by skill and call; then inputs change, are repeated, or lose rows.
    steps = [
        ({}, {"41", "900"}),
        ({"agent_skills": [*tables["agent_skills"], ("42", "NonFTTH_Mobile", "OR_MOBILE")]}, set()),
        ({"call_evals": [call, (2, "42", *call[2:])], "model_scores": [*tables["model_scores"], (101, "41", 0.1)]}, {"41", "42"}),
        ({"agent_skills": [("42", None, "OR_MOBILE"), ("42", "NonFTTH_Fixe", None), ("42", "NonFTTH_Fixe", "OR_FIXE"),
                           *tables["agent_skills"][1:]]}, {"41", "42"}),
        ({"model_scores": [row for row in tables["model_scores"] if row[0] != 103]}, {"41", "42", "900"}),
    ]
    computed = []
    work = jobs.change_ops.rows_of_agents

    def spy(inputs, live, agents, policy):
        computed.append({row["agent_id"] for row in agents.collect()})
        return work(inputs, live, agents, policy)

    monkeypatch.setattr(jobs.change_ops, "rows_of_agents", spy)
    store = {name: VersionedTable(spark, str(tmp_path / name), schemas.AGENT_PRIORITIES) for name in ("full", "changed")}
    for change, agents in steps:
        tables |= change
        inputs = Inputs.from_frames(spark, **{name: spark.createDataFrame(rows, schemas.INPUTS[name]) for name, rows in tables.items()})
        jobs.refresh(inputs, store["full"].root, AS_OF)
        jobs.refresh_changed(inputs, store["changed"].root, AS_OF)
        assert rows_of(store["changed"].read()) == rows_of(store["full"].read())
        assert computed[-1] == agents, change
