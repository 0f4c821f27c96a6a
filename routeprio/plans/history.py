"""Reports on past priorities, replayed from the activation snapshots.

Each function takes ``(spark, base_dir)`` and returns a DataFrame; its ``*_SQL``
states in DuckDB SQL what it returns, replaying the refresh snapshot by snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.functions.labels import is_staff, is_unknown_call, last_lookback_day
from routeprio.operators import history as ops
from routeprio.operators.relational import dealt_out, null_aware_anti_join, tasks_for
from routeprio.operators.scoring import live_scores, vdn_kinds
from routeprio.plans.reference_sql import HISTORY_CTES, LIVE_CTES, with_ctes
from routeprio.policy import DEFAULT_POLICY, Policy
from routeprio.sources.tables import Inputs, load_inputs


def priority_periods_backfill(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The periods in which each agent held each priority on each VDN, had every snapshot been refreshed.

    A period is open (NULL ``valid_to``) if it holds at the newest snapshot.  The
    refreshes see only calls that had arrived by then; skills, routes and scores are
    today's.
    """
    inputs = load_inputs(spark, base_dir)
    times = ops.snapshot_times(inputs)
    kinds = vdn_kinds(inputs.vdn_routes, policy)
    return ops.priority_spans(inputs, kinds, policy).join(F.broadcast(kinds), "kind").select(
        "agent_id", "vdn", "priority", F.get(times, F.col("since") - 1).alias("valid_from"),
        F.get(times, F.col("until") - 1).alias("valid_to"))


PRIORITY_PERIODS_BACKFILL_SQL = with_ctes(HISTORY_CTES, "SELECT * FROM periods")


#: Calls, repeated deliveries included, that one task makes distinct and counts.
CALLS_PER_TASK = 500_000


def _calls_per_snapshot(inputs: Inputs, *keys: str, tasks: int) -> DataFrame:
    """Distinct calls counted by agent, day, ``keys`` and ``at``, the number of the snapshot valid at the call.

    A shared login may hold a third of all calls.  Its days are dealt out to different tasks,
    and counted first, it has few rows left to join.
    """
    calls = inputs.call_evals.select("call_id", "agent_id", "vdn", "call_time", F.to_date("call_time").alias("call_date"))
    distinct = dealt_out(calls, "agent_id", "call_date", tasks=tasks).distinct()
    return ops.with_snapshot(distinct, inputs, "at", "call_time").groupBy("agent_id", "call_date", *keys, "at").agg(
        F.count("*").alias("calls"), F.min("call_time").alias("first_call_time"))


def calls_by_agent_priority(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Calls and agents per day, VDN and the priority that the agent had there when the call came in.

    Calls of agents without a priority on the VDN count under a NULL priority.
    """
    inputs = load_inputs(spark, base_dir)
    kinds = vdn_kinds(inputs.vdn_routes, policy)
    tasks = tasks_for(inputs.call_evals, CALLS_PER_TASK)
    counted = _calls_per_snapshot(inputs, "vdn", tasks=tasks).join(F.broadcast(kinds), "vdn", "left")
    held = ops.priority_spans(inputs, kinds, policy, tasks)
    rows = counted.join(held, (counted["agent_id"] == held["agent_id"]) & (counted["kind"] == held["kind"])
                        & (F.col("at") >= F.col("since")) & (F.col("at") < F.col("until")), "left")
    # With the kind, which the VDN decides, rows are grouped in the tasks that joined them.
    per_agent = rows.groupBy("call_date", counted["vdn"], counted["kind"], "priority", counted["agent_id"]).agg(F.sum("calls").alias("calls"))
    return per_agent.groupBy("call_date", "vdn", "priority").agg(F.sum("calls").alias("calls"), F.count("*").alias("agents"))


CALLS_BY_AGENT_PRIORITY_SQL = with_ctes(HISTORY_CTES + """,
calls AS (SELECT DISTINCT call_id, agent_id, vdn, call_time FROM call_evals)""", """
SELECT CAST(c.call_time AS DATE) AS call_date, c.vdn, p.priority, count(*) AS calls, count(DISTINCT c.agent_id) AS agents
FROM calls c LEFT JOIN periods p ON p.agent_id = c.agent_id AND p.vdn = c.vdn AND p.valid_from <= c.call_time
                                AND (p.valid_to > c.call_time OR p.valid_to IS NULL)
GROUP BY ALL""")


def calls_before_first_priority(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How many calls each agent took before a refresh first gave them a priority on any VDN.

    All of an agent's calls count if none ever did.
    """
    inputs = load_inputs(spark, base_dir)
    times = ops.snapshot_times(inputs)
    tasks = tasks_for(inputs.call_evals, CALLS_PER_TASK)
    held = ops.priority_spans(inputs, vdn_kinds(inputs.vdn_routes, policy), policy, tasks).select("agent_id", "since")
    # Both sides are dealt out alike, else the join takes the smaller number of tasks.
    first = dealt_out(held, "agent_id", tasks=tasks).groupBy("agent_id").agg(F.min("since").alias("_first"))
    rows = dealt_out(_calls_per_snapshot(inputs, tasks=tasks), "agent_id", tasks=tasks).join(first, "agent_id", "left")
    early = F.col("_first").isNull() | (F.col("at") < F.col("_first"))
    return rows.groupBy("agent_id").agg(
        F.min("first_call_time").alias("first_call_time"), F.min("_first").alias("_first"),
        F.sum(F.when(early, F.col("calls")).otherwise(0)).alias("calls_before")).select(
        "agent_id", "first_call_time", F.get(times, F.col("_first") - 1).alias("first_priority_at"), "calls_before")


CALLS_BEFORE_FIRST_PRIORITY_SQL = with_ctes(HISTORY_CTES + """,
firsts AS (SELECT agent_id, min(valid_from) AS first_priority_at FROM periods GROUP BY agent_id)""", """
SELECT c.agent_id, min(c.call_time) AS first_call_time, f.first_priority_at,
       count(DISTINCT c.call_id) FILTER (WHERE f.first_priority_at IS NULL OR c.call_time < f.first_priority_at) AS calls_before
FROM call_evals c LEFT JOIN firsts f ON f.agent_id = c.agent_id
GROUP BY c.agent_id, f.first_priority_at""")


def late_call_missed_agents(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Agents whom cold start missed at the midnight of ``as_of``, as their flagged calls arrived only later.

    A call concerns the few midnights from which the look-back reaches it, so each is
    dealt to those, and one count per agent and midnight tells whether the run saw any.
    """
    inputs = load_inputs(spark, base_dir)
    flagged = inputs.call_evals.where(is_staff("agent_id", policy) & is_unknown_call(policy)).select(
        "agent_id", "call_id", "call_time", "recorded_at").distinct()
    # The run also sees calls that are dated after it but arrived before it.
    first_run = F.date_add(F.least(F.to_date("call_time"), F.to_date("recorded_at")), 1)
    runs = flagged.withColumn("_last", last_lookback_day("call_time", policy.lookback_days)).where(first_run <= F.col("_last"))
    runs = runs.withColumn("as_of", F.explode(F.sequence(first_run, F.col("_last"))))
    midnight = F.col("as_of").cast("timestamp_ntz")
    took_place = F.col("call_time") < midnight
    missed = runs.groupBy("as_of", "agent_id").agg(
        F.count_if(took_place).alias("calls"), F.min(F.when(took_place, F.col("recorded_at"))).alias("first_arrival"),
        F.count_if(F.col("recorded_at") < midnight).alias("_seen")).where((F.col("_seen") == 0) & (F.col("calls") > 0)).drop("_seen")
    skilled = missed.join(inputs.agent_skills.select("agent_id"), "agent_id", "left_semi")
    return null_aware_anti_join(skilled, live_scores(inputs, policy), "agent_id").select("as_of", "agent_id", "calls", "first_arrival")


LATE_CALL_MISSED_AGENTS_SQL = with_ctes(LIVE_CTES + """,
flagged AS (SELECT DISTINCT agent_id, call_id, call_time, recorded_at FROM call_evals
            WHERE upper(sensor_key) = 'TLS' AND unknown_agent = 1 AND starts_with(agent_id, '4')),
runs AS (SELECT CAST(d AS DATE) AS as_of, d AS midnight FROM range(
           (SELECT date_trunc('day', min(least(call_time, recorded_at))) FROM call_evals),
           (SELECT max(call_time) + INTERVAL 10 DAY FROM call_evals), INTERVAL 1 DAY) t(d))""", """
SELECT r.as_of, f.agent_id, count(DISTINCT f.call_id) FILTER (WHERE f.call_time < r.midnight) AS calls,
       min(f.recorded_at) FILTER (WHERE f.call_time < r.midnight) AS first_arrival
FROM runs r JOIN flagged f ON f.call_time > r.midnight - INTERVAL 5 DAY
WHERE f.agent_id IN (SELECT agent_id FROM agent_skills) AND f.agent_id NOT IN (SELECT agent_id FROM ams)
GROUP BY r.as_of, f.agent_id
HAVING count(*) FILTER (WHERE f.recorded_at < r.midnight) = 0 AND count(*) FILTER (WHERE f.call_time < r.midnight) > 0""")
