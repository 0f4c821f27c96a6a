"""Single steps of the refresh on made-up rows: each case fails if its rule is broken."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from routeprio import schemas
from routeprio.operators import cold_start, publish, relational, scoring
from routeprio.plans import audits, calls, jobs, planning, priorities
from routeprio.policy import DEFAULT_POLICY
from routeprio.sources.store import VersionedTable
from routeprio.sources.tables import Inputs, load_inputs
from tests.compare import duckdb_rows
from tests.test_edge_cases import AS_OF, LIVE_AT, build_inputs

OLDER = LIVE_AT - timedelta(days=1)


def test_only_units_of_the_newest_snapshot_with_allowed_names_are_live(spark):
    units = [(1, "telco_france_Fixe", 101), (2, "TELCO_FRANCE_mobile", 102), (3, "telco_france_FTTH", 103),
             (4, "telco-france_care", 104), (5, "telco_france_Fixe_Pilot", 105)]
    activations = [(1, LIVE_AT), (1, LIVE_AT), (2, LIVE_AT), (3, OLDER), (4, LIVE_AT), (5, LIVE_AT), (3, None)]
    inputs = Inputs.from_frames(spark, routing_units=spark.createDataFrame(units, schemas.ROUTING_UNITS),
                                unit_activations=spark.createDataFrame(activations, schemas.UNIT_ACTIVATIONS))
    # A care unit stays out even if it is listed; '_' in a pattern stands for any character.
    policy = replace(DEFAULT_POLICY, unit_lines={**DEFAULT_POLICY.unit_lines, "telco-france_care": "FTTH"})
    assert Counter(map(tuple, scoring.active_models(inputs, policy).collect())) == Counter(
        [(101, "telco_france_Fixe"), (102, "TELCO_FRANCE_mobile")])
    assert Counter(map(tuple, scoring.latest_snapshot_units(inputs).collect())) == Counter(
        row for row in activations if row[1] == LIVE_AT)


def test_latest_time_of_nothing_is_null(spark):
    none = spark.createDataFrame([], schemas.UNIT_ACTIVATIONS)
    assert spark.range(1).select(relational.latest_time(none, "activated_at").alias("t")).first()[0] is None
    assert relational.latest_rows(none, "activated_at").count() == 0


def test_one_join_finds_own_skills_or_donors(spark):
    scores = spark.createDataFrame([(103, "telco_france_FTTH", agent, 0.1, "FTTH") for agent in ("own", "null", "lends", "none", None)]
                                   + [(101, "telco_france_Fixe", "lends", 0.1, "NonFTTH_Fixe")],
                                   "model_id long, unit_name string, agent_id string, percentile double, line string")
    skills = spark.createDataFrame([
        ("own", "ftth", "TLV_FTTH"), ("own", "ftth", "TLV_FTTH"), ("own", "NonFTTH_Fixe", "OR_FIXE"),
        ("null", "FTTH", None), ("null", "NonFTTH_Fixe", "OR_FIXE"),
        ("lends", "nonftth_fixe", "or_fixe"), ("lends", "NonFTTH_Fixe", "METAL_FIXE"), ("lends", "NonFTTH_Mobile", "OR_MOBILE"),
        ("none", None, "OR_FIXE"), (None, "NonFTTH_Fixe", "OR_FIXE")], schemas.AGENT_SKILLS)
    found = scoring.attach_own_or_donor_skills(scores, skills)
    assert Counter(tuple(row) for row in found.select("agent_id", "line", "skill_tag", "skill", "_mobile_donor", "_fixe_donor").collect()) == Counter([
        ("own", "FTTH", "ftth", "TLV_FTTH", None, None), ("own", "FTTH", "ftth", "TLV_FTTH", None, None),
        ("null", "FTTH", "FTTH", None, None, None),
        ("lends", "FTTH", None, None, "OR_MOBILE", "METAL_FIXE"),
        ("lends", "NonFTTH_Fixe", "nonftth_fixe", "or_fixe", None, None),
        ("lends", "NonFTTH_Fixe", "NonFTTH_Fixe", "METAL_FIXE", None, None),
        ("none", "FTTH", None, None, None, None), (None, "FTTH", None, None, None, None)])


def test_fresh_rows_are_distinct_within_and_across_both_groups(spark):
    scored = spark.createDataFrame([("a", 1, 7), ("a", 1, 7), ("a", 2, 7), (None, None, 7), (None, None, 7)], "agent_id string, priority int, vdn int")
    cold = spark.createDataFrame([("a", 1, 7), ("b", None, None), ("b", None, None)], "agent_id string, priority int, vdn int")
    fresh = publish.fresh_priority_rows(build_inputs(spark), AS_OF, scored=scored, cold=cold)
    assert Counter((row["agent_id"], row["virtual_priority"], row["vdn"]) for row in fresh.collect()) == Counter(
        [("a", 1, 7), ("a", 2, 7), (None, None, 7), ("b", None, None)])


def test_cold_start_routes_hold_repeated_skills_once(spark):
    inputs = build_inputs(spark, skills41=["OR_FIXE", "OR_FIXE", "METAL_FIXE"])
    assert Counter(map(tuple, cold_start.cold_start_routes(inputs, AS_OF).collect())) == Counter(
        [("41", "NonFTTH_Fixe", skill, 1001) for skill in ("OR_FIXE", "METAL_FIXE")])


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    """Agent 41 has two skills, so two priorities, on 1001; agent 900 has a Fixe skill only, so misses on other lines."""
    folder = str(tmp_path_factory.mktemp("small"))
    inputs = build_inputs(spark, scores41={"Fixe": 0.6}, skills41=["OR_FIXE", "METAL_FIXE"], no_routes_for=("Mobile",))
    for name in schemas.INPUTS:
        inputs.table(name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_audits_of_fresh_rows(spark, base_dir):
    counts = {tuple(row) for row in audits.priority_key_counts(spark, base_dir, AS_OF).select("agent_id", "vdn", "n").collect()}
    assert counts == {("41", 1001, 2), ("900", 1001, 1), ("900", 1028, 1), ("900", 2001, 1)}
    preview = priorities.publish_preview(spark, base_dir, AS_OF)
    assert Counter((row["agent_id"], row["vdn"]) for row in preview.collect()) == Counter(
        [("41", 1001), ("41", 1001), ("900", 1001), ("900", 1028), ("900", 2001)])
    missed = audits.unmatched_skill_audit(spark, base_dir)
    assert {row["agent_id"] for row in missed.collect()} == {"900"}


def test_every_stage_is_saved_as_a_table_that_can_be_read(spark, base_dir):
    saved = {row["stage"]: row for row in jobs.stage_snapshot_tables(spark, base_dir, AS_OF).collect()}
    assert saved["active_models"]["rows"] == 3 and saved["unknown_agents"]["rows"] == 0
    fresh = VersionedTable(spark, saved["fresh_priority_rows"]["table_root"]).read()
    direct = publish.fresh_priority_rows(load_inputs(spark, base_dir), AS_OF)
    assert fresh.count() == saved["fresh_priority_rows"]["rows"]
    assert Counter(map(tuple, fresh.collect())) == Counter(map(tuple, direct.collect()))


def test_quartiles_lie_within_their_rank_error(spark, sf001):
    exact = duckdb_rows(sf001, "SELECT model_id, percentile FROM model_scores WHERE percentile IS NOT NULL")
    rows = audits.approx_live_percentile_quartiles(spark, sf001).collect()
    assert len(rows) == 3
    for row in rows:
        values = [value for model, value in exact if model == row["model_id"]]
        for share, found in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            below, upto = sum(v < found for v in values), sum(v <= found for v in values)
            assert below - 0.01 * len(values) <= share * len(values) <= upto + 0.01 * len(values)


def test_daily_callers_are_counted_within_a_few_percent(spark, sf001):
    exact = dict(duckdb_rows(sf001, "SELECT CAST(call_time AS DATE), count(DISTINCT agent_id) FROM call_evals GROUP BY 1"))
    found = {row[0]: row[1] for row in calls.approx_daily_distinct_callers(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    apart = [abs(found[day] - exact[day]) / exact[day] for day in exact]
    assert max(apart) <= 0.05


def test_drift_is_near_the_exact_one_and_outlives_the_scores(spark, sf001, tmp_path):
    exact = {row[0]: row[1:] for row in duckdb_rows(sf001, planning.EXACT_SCORE_DRIFT_SQL)}

    def check(base):
        found = {row[0]: tuple(row)[1:] for row in planning.score_drift_between_versions(spark, base, root=str(tmp_path / "sums")).collect()}
        assert {unit: row[:4] for unit, row in found.items()} == {unit: row[:4] for unit, row in exact.items()}
        assert all(abs(found[unit][4] - exact[unit][4]) <= 0.01 for unit in exact)

    check(sf001)
    inputs, base = load_inputs(spark, sf001), str(tmp_path / "later")
    for name in ("unit_activations", "routing_units"):
        inputs.table(name).write.parquet(f"{base}/{name}.parquet")
    newest = inputs.model_scores.where("model_id % 10 = 3")
    newest.write.parquet(f"{base}/model_scores.parquet")
    check(base)
