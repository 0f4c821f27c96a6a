"""Unknown agents: staff who take calls the evaluator cannot match and who have no live score.

They get a skill-only priority on every VDN of the unit their skill's line
belongs to.  The call log is the largest input: it is filtered in the Parquet
scan (time, flag and sensor), reduced to distinct agent ids with a map-side
partial aggregate (a shared login holding a third of the calls collapses to one
row per task before the shuffle) and only then joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprio.functions.labels import is_staff, is_unknown_call, lookback_cutoff, unit_of_line
from routeprio.functions.rules import cold_start_covers, cold_start_priority
from routeprio.operators.relational import dealt_out, null_aware_anti_join
from routeprio.operators.scoring import expand_routes, live_scores
from routeprio.policy import DEFAULT_POLICY, Policy
from routeprio.sources.tables import Inputs


def recent_unknown_calls(calls: DataFrame, as_of: date | Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Calls after midnight ``lookback_days`` before ``as_of`` on the unknown sensor, flagged unknown."""
    cutoff = lookback_cutoff(as_of, policy.lookback_days)
    return calls.where((F.col("call_time") > cutoff) & is_unknown_call(policy))


def recent_unknown_callers(inputs: Inputs, as_of: date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per agent id: distinct recent unknown calls and the last call time."""
    calls = recent_unknown_calls(inputs.call_evals, as_of, policy)
    return (calls.select("agent_id", "call_id", "call_time").distinct()
            .groupBy("agent_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.max("call_time").alias("last_call_time")))


def live_scored_ids(inputs: Inputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Agent ids of every live score row; NULL for a live model without scores."""
    return live_scores(inputs, policy).select("agent_id")


def unknown_agents(inputs: Inputs, as_of: date | None, policy: Policy = DEFAULT_POLICY,
                   live: DataFrame | None = None) -> DataFrame:
    """Skill rows of staff agents with a recent unknown call and no live score.

    Live units are not checked and "no live score" is SQL ``NOT IN``: one live
    model without scores leaves a NULL id and turns cold start off.  ``as_of``
    None drops the look-back window (any flagged call counts).
    """
    if as_of is None:
        calls = inputs.call_evals.where(is_unknown_call(policy))
    else:
        calls = recent_unknown_calls(inputs.call_evals, as_of, policy)
    callers = calls.select("agent_id").distinct()
    staff_skills = inputs.agent_skills.where(is_staff("agent_id", policy)).join(callers, "agent_id", "left_semi")
    scored_ids = (live if live is not None else live_scores(inputs, policy)).select("agent_id")
    unscored = null_aware_anti_join(staff_skills, scored_ids, "agent_id")
    return unscored.select("agent_id", "line", "skill", unit_of_line("line", policy).alias("unit_name"))


def cold_start_routes(inputs: Inputs, as_of: date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (agent_id, line, skill, vdn) of unknown agents on their unit's VDNs."""
    rows = expand_routes(unknown_agents(inputs, as_of, policy), inputs.vdn_routes)
    return rows.select("agent_id", "line", "skill", "vdn").distinct()


def skill_only_priorities(unknown: DataFrame, routes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Smallest skill-only priority per agent and VDN of the given unknown-agent skill rows.

    Routes multiply the rows, so these are dealt out by their keys before they are
    grouped: a task then holds the groups of its own share only.
    """
    rows = expand_routes(unknown.withColumn("priority", cold_start_priority("line", "skill", policy)), routes)
    return (dealt_out(rows.select("agent_id", "vdn", "priority"), "agent_id", "vdn")
            .groupBy("agent_id", "vdn").agg(F.min("priority").alias("priority")))


def cold_start_priorities(inputs: Inputs, as_of: date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Smallest skill-only priority per unknown agent and VDN (NULL VDN is one group)."""
    return skill_only_priorities(unknown_agents(inputs, as_of, policy), inputs.vdn_routes, policy)


def cold_start_rule_misses(inputs: Inputs, as_of: date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unknown agents' skill rows that no cold-start rule covers, per (line, skill) as stored."""
    rows = unknown_agents(inputs, as_of, policy).where(~cold_start_covers("line", "skill", policy))
    return rows.groupBy("line", "skill").agg(F.count(F.lit(1)).alias("rows"),
                                             F.countDistinct("agent_id").alias("agents"))
