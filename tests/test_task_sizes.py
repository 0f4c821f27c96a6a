"""Rows that routes multiply stay in as many tasks as asked for, however few bytes they take."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from routeprio import schemas
from routeprio.operators.cold_start import skill_only_priorities
from routeprio.plans import planning

AGENTS = [str(number) for number in range(400, 440)]
SKILLS = [(agent, "NonFTTH_Fixe", "OR_FIXE") for agent in AGENTS]
ROUTES = [("telco_france_Fixe", 1001), ("telco_france_Fixe", 1003), ("telco_france_Fixe", 1029), ("telco_france_Mobile", 1500)]


def tasks(frame) -> int:
    return frame.select(F.spark_partition_id()).distinct().count()


def test_skill_only_priorities_are_not_merged_into_one_task(spark):
    skills = spark.createDataFrame(SKILLS, schemas.AGENT_SKILLS).withColumn("unit_name", F.lit("telco_france_Fixe"))
    found = skill_only_priorities(skills, spark.createDataFrame(ROUTES, schemas.VDN_ROUTES))
    assert found.count() == 3 * len(AGENTS) and tasks(found) > 1


def test_rule_backtest_counts_agents_on_every_vdn_of_a_kind(spark, tmp_path, monkeypatch):
    """The agents are counted on 1001, 1029 and 1500 only; 1003 is served like 1001."""
    rows = {
        "unit_activations": [(1, datetime(2024, 1, 1))],
        "routing_units": [(1, "telco_france_Fixe", 101)],
        "vdn_routes": ROUTES,
        "model_scores": [(101, agent, 0.9) for agent in AGENTS],
        "agent_skills": SKILLS,
    }
    for name, found in rows.items():
        spark.createDataFrame(found, schemas.INPUTS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    routed = []
    rule = planning.skill_only_priorities
    monkeypatch.setattr(planning, "skill_only_priorities", lambda skills, routes, policy: routed.append(routes) or rule(skills, routes, policy))
    found = {tuple(row) for row in planning.cold_start_rule_backtest(spark, str(tmp_path)).collect()}
    assert found == {(vdn, 1, 0, len(AGENTS)) for vdn in (1001, 1003, 1029)}
    assert {row.vdn for row in routed[0].collect()} == {1001, 1029, 1500}
