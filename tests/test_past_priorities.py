"""Replayed priorities of five made-up snapshots, each at 05:00 on one of the first days of 2024.

The first model version of the Fixe unit is live at snapshots 1, 2 and 4, the
second at 5; nothing routed is live at 3.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from routeprio import schemas
from routeprio.operators.scoring import routes_of_kinds, vdn_kinds
from routeprio.plans import history

T = [datetime(2024, 1, day, 5) for day in range(1, 6)]
SECOND = timedelta(seconds=1)


def call(number, agent, time, recorded=None, flagged=1):
    return number, agent, time, "TLS", flagged, 1001, recorded or time + SECOND


CALLS = [
    call(1, "41", datetime(2024, 1, 2, 10)),
    call(2, "42", datetime(2024, 1, 2, 10), datetime(2024, 1, 4, 12)),
    call(3, "43", datetime(2024, 1, 2, 23, 59, 59), datetime(2024, 1, 3)),
    call(4, "44", datetime(2024, 1, 2, 23, 59, 58), datetime(2024, 1, 2, 23, 59, 59)),
    call(5, "8", T[0] - SECOND, flagged=0), call(6, "8", T[0], flagged=0), call(7, "8", T[2], flagged=0),
    call(8, "8", T[4] - SECOND, flagged=0), call(9, "8", T[4], flagged=0), call(9, "8", T[4], flagged=0),
]


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("past"))
    rows = {
        "unit_activations": [(1, T[0]), (1, T[1]), (1, T[1]), (9, T[2]), (1, T[3]), (4, T[4]), (9, None)],
        "routing_units": [(1, "telco_france_Fixe", 101), (4, "TELCO_france_Fixe", 104), (9, "root_mu", 109)],
        "vdn_routes": [("telco_france_Fixe", 1001)],
        "model_scores": [(101, "7", 0.9), (104, "7", 0.9), (101, "8", 0.9), (104, "8", 0.4), (101, "41", 0.9), (101, "-1", 0.9)],
        "agent_skills": [(agent, "NonFTTH_Fixe", "OR_FIXE") for agent in ("7", "8", "41", "42", "43", "44", "-1")],
        "call_evals": CALLS,
        "agent_priorities": [],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, schemas.INPUTS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_periods_end_at_gaps_and_span_repeated_priorities(spark, base_dir):
    found = {(row[0], *row[2:]) for row in history.priority_periods_backfill(spark, base_dir).collect()}
    assert found == {
        ("7", 0, T[0], T[2]), ("7", 0, T[3], None),
        ("8", 0, T[0], T[2]), ("8", 0, T[3], T[4]), ("8", 1, T[4], None),
        # Without a live score, a flagged call brings the skill-only priority.
        ("41", 0, T[0], T[2]), ("41", 1, T[2], T[3]), ("41", 0, T[3], T[4]), ("41", 1, T[4], None),
        # 42 was flagged before snapshot 3, but that became known before snapshot 5 only.
        ("42", 1, T[4], None),
        ("43", 1, T[2], None), ("44", 1, T[2], None)}


def test_a_call_at_a_period_s_edge_belongs_to_the_period_that_starts(spark, base_dir):
    found = {(row["call_date"].day, row["priority"]): (row["calls"], row["agents"])
             for row in history.calls_by_agent_priority(spark, base_dir).collect() if row["call_date"] != date(2024, 1, 2)}
    assert found == {(1, None): (1, 1), (1, 0): (1, 1), (3, None): (1, 1), (5, 0): (1, 1), (5, 1): (1, 1)}


def test_calls_before_the_first_priority(spark, base_dir):
    found = {row["agent_id"]: (row["first_priority_at"], row["calls_before"])
             for row in history.calls_before_first_priority(spark, base_dir).collect()}
    assert found == {"8": (T[0], 1), "41": (T[0], 0), "42": (T[4], 1), "43": (T[2], 1), "44": (T[2], 1)}


def test_late_calls_on_each_side_of_midnight(spark, base_dir):
    found = {(row["as_of"].day, row["agent_id"]): (row["calls"], row["first_arrival"])
             for row in history.late_call_missed_agents(spark, base_dir).collect()}
    assert found == {(3, "42"): (1, datetime(2024, 1, 4, 12)), (4, "42"): (1, datetime(2024, 1, 4, 12)),
                     (3, "43"): (1, datetime(2024, 1, 3))}


def test_periods_are_worked_out_in_as_many_tasks_as_asked_for(spark, base_dir):
    """However few bytes the rows take: merged into one task, they would need its memory all at once."""
    periods = history.priority_periods_backfill(spark, base_dir)
    assert periods.select(F.spark_partition_id()).distinct().count() > 1


def test_more_calls_are_counted_in_more_tasks(spark, base_dir, monkeypatch):
    monkeypatch.setattr(history, "CALLS_PER_TASK", 1)
    assert history.calls_before_first_priority(spark, base_dir).rdd.getNumPartitions() == len(CALLS)


def test_more_calls_are_joined_with_priorities_in_more_tasks(spark, base_dir, monkeypatch, capsys):
    monkeypatch.setattr(history, "CALLS_PER_TASK", 1)
    history.calls_by_agent_priority(spark, base_dir).explain()
    assert re.search(rf"hashpartitioning\(agent_id#\d+, vdn#\d+, {len(CALLS)}\)", capsys.readouterr().out)


def test_vdns_of_a_kind_serve_the_same_routed_units(spark, base_dir):
    """1001 and 1003 serve the same unit; 1500 serves another one too, and 9000 none that is routed."""
    routes = [("telco_france_Fixe", 1001), ("TELCO_FRANCE_FIXE", 1003), ("telco_france_Fixe", 1500), ("telco_france_Mobile", 1500),
              ("telco_france_Fixe", 1029), ("telco_france_Care", 9000), ("telco_france_Fixe", None)]
    frame = spark.createDataFrame(routes, schemas.VDN_ROUTES)
    kinds = vdn_kinds(frame)
    assert {tuple(row) for row in kinds.collect()} == {(1001, 1001), (1003, 1001), (1500, 1500), (1029, 1029)}
    assert {row.vdn for row in routes_of_kinds(frame, kinds).collect()} == {1001, 1500, 1029}
