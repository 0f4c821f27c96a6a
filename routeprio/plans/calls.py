"""Reports over the evaluated-call log, the largest input.

Repeated deliveries of a call are identical rows, so every report first takes
the distinct rows of just the columns it needs: a partial aggregate per task,
then one shuffle hashed on those columns (``call_id`` among them), which spreads
a shared login holding a third of all calls evenly over the cluster.  The
per-key aggregate that follows is again partial, so no key reaches one task
with more than one row per upstream task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeprio.functions.labels import folded, is_staff, label_eq, lookback_cutoff
from routeprio.operators import cold_start as cold_ops
from routeprio.operators import scoring as ops
from routeprio.plans.reference_sql import DEFAULT_CUTOFF, LIVE_CTES, with_ctes
from routeprio.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from routeprio.schemas import CALL_COLUMNS
from routeprio.sources.tables import load_inputs

MICROS_PER_HOUR = 3_600_000_000


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id; copies of a call are identical rows."""
    return calls.select(*CALL_COLUMNS).distinct()


def deduplicated_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The call log with repeated deliveries removed."""
    return distinct_calls(load_inputs(spark, base_dir).call_evals)


DEDUPLICATED_CALLS_SQL = "SELECT DISTINCT * FROM call_evals"


def duplicate_call_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls delivered more than once, with their number of copies."""
    calls = load_inputs(spark, base_dir).call_evals
    grouped = calls.groupBy("call_id", "agent_id", "call_time").agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select("call_id", "copies", "agent_id", "call_time")


DUPLICATE_CALL_DELIVERIES_SQL = """
SELECT call_id, count(*) AS copies, any_value(agent_id) AS agent_id, any_value(call_time) AS call_time
FROM call_evals GROUP BY call_id HAVING count(*) >= 2"""


def late_call_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call day: calls, calls recorded more than a day late, and the longest delay."""
    calls = load_inputs(spark, base_dir).call_evals
    unique = calls.select("call_id", "call_time", "recorded_at").distinct()
    delay = F.timestamp_diff("MICROSECOND", F.col("call_time"), F.col("recorded_at"))
    return unique.groupBy(F.to_date("call_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(delay > 24 * MICROS_PER_HOUR).alias("late_calls"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))


LATE_CALL_ARRIVALS_SQL = """
SELECT CAST(call_time AS DATE) AS call_date, count(*) AS calls,
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(call_time) > 86400000000) AS late_calls,
       max(epoch_us(recorded_at) - epoch_us(call_time)) / CAST(3600000000 AS DOUBLE) AS max_delay_hours
FROM (SELECT DISTINCT call_id, call_time, recorded_at FROM call_evals) GROUP BY CAST(call_time AS DATE)"""


def _tls_unknown(policy: Policy):
    return F.coalesce(label_eq("sensor_key", policy.unknown_sensor)
                      & (F.col("unknown_agent") == policy.unknown_flag), F.lit(False))


def daily_unknown_calls(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per call day: calls, TLS calls flagged unknown and the agents taking them."""
    calls = load_inputs(spark, base_dir).call_evals
    unique = calls.select("call_id", "agent_id", F.to_date("call_time").alias("call_date"),
                          _tls_unknown(policy).alias("_flagged")).distinct()
    return unique.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("_flagged")).alias("tls_unknown_calls"),
        F.countDistinct(F.when(F.col("_flagged"), F.col("agent_id"))).alias("tls_unknown_agents"))


DAILY_UNKNOWN_CALLS_SQL = """
SELECT CAST(call_time AS DATE) AS call_date, count(*) AS calls,
       count(*) FILTER (WHERE upper(sensor_key) = 'TLS' AND unknown_agent = 1) AS tls_unknown_calls,
       count(DISTINCT agent_id) FILTER (WHERE upper(sensor_key) = 'TLS' AND unknown_agent = 1) AS tls_unknown_agents
FROM (SELECT DISTINCT * FROM call_evals) GROUP BY CAST(call_time AS DATE)"""


def agent_call_summary(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per agent over the whole history: calls, TLS calls, unknown flags, first and last call."""
    calls = load_inputs(spark, base_dir).call_evals
    unique = calls.select("call_id", "agent_id", "call_time", "sensor_key", "unknown_agent").distinct()
    return unique.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.coalesce(label_eq("sensor_key", policy.unknown_sensor), F.lit(False))).alias("tls_calls"),
        F.count_if(F.coalesce(F.col("unknown_agent") == policy.unknown_flag, F.lit(False))).alias("unknown_calls"),
        F.min("call_time").alias("first_call_time"),
        F.max("call_time").alias("last_call_time"))


AGENT_CALL_SUMMARY_SQL = """
SELECT agent_id, count(*) AS calls, count(*) FILTER (WHERE upper(sensor_key) = 'TLS') AS tls_calls,
       count(*) FILTER (WHERE unknown_agent = 1) AS unknown_calls,
       min(call_time) AS first_call_time, max(call_time) AS last_call_time
FROM (SELECT DISTINCT * FROM call_evals) GROUP BY agent_id"""


def busiest_agents_top20(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The agent ids with the most distinct calls; ties by agent id."""
    calls = load_inputs(spark, base_dir).call_evals
    per_agent = calls.select("agent_id", "call_id").distinct().groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"))
    leaders = per_agent.orderBy(F.col("calls").desc(), F.col("agent_id").asc()).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("calls").desc(), F.col("agent_id").asc())).cast("int"))
    return ranked.select("rank", "agent_id", "calls")


BUSIEST_AGENTS_TOP20_SQL = """
SELECT CAST(row_number() OVER (ORDER BY calls DESC, agent_id) AS INTEGER) AS rank, agent_id, calls FROM (
  SELECT agent_id, count(DISTINCT call_id) AS calls FROM call_evals GROUP BY agent_id
  ORDER BY calls DESC, agent_id LIMIT 20)"""


def vdn_recent_call_volume(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Calls and agents per routing number in the cold-start look-back window."""
    calls = load_inputs(spark, base_dir).call_evals
    recent = calls.where(F.col("call_time") > lookback_cutoff(as_of, policy.lookback_days))
    unique = recent.select("vdn", "call_id", "agent_id").distinct()
    return unique.groupBy("vdn").agg(F.count(F.lit(1)).alias("calls"),
                                     F.countDistinct("agent_id").alias("agents"))


VDN_RECENT_CALL_VOLUME_SQL = f"""
SELECT vdn, count(DISTINCT call_id) AS calls, count(DISTINCT agent_id) AS agents FROM call_evals
WHERE call_time > {DEFAULT_CUTOFF} GROUP BY vdn"""


def approx_daily_distinct_callers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per call day: approximate distinct agents (HyperLogLog++, relative error ``rsd``) and exact calls."""
    calls = load_inputs(spark, base_dir).call_evals
    unique = calls.select(F.to_date("call_time").alias("call_date"), "call_id", "agent_id").distinct()
    return unique.groupBy("call_date").agg(F.approx_count_distinct("agent_id", rsd).alias("agents"),
                                           F.count(F.lit(1)).alias("calls"))


def unskilled_unknown_callers(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff flagged unknown on recent TLS calls who have no skill row, so cold start misses them."""
    inputs = load_inputs(spark, base_dir)
    callers = cold_ops.recent_unknown_callers(inputs, as_of, policy).where(is_staff("agent_id", policy))
    skilled = inputs.agent_skills.select("agent_id").distinct()
    return callers.join(skilled, "agent_id", "left_anti")


UNSKILLED_UNKNOWN_CALLERS_SQL = f"""
SELECT agent_id, count(DISTINCT call_id) AS calls, max(call_time) AS last_call_time FROM call_evals
WHERE call_time > {DEFAULT_CUTOFF} AND upper(sensor_key) = 'TLS' AND unknown_agent = 1
  AND starts_with(agent_id, '4') AND agent_id NOT IN (SELECT agent_id FROM agent_skills)
GROUP BY agent_id"""


def unknown_agent_backlog(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per call day, agents flagged unknown on recent TLS calls whom cold start cannot place.

    ``reason`` is ``no_staff_prefix`` for an id without the staff prefix (or no
    id at all) and ``no_skill_row`` for staff without any skill row.  ``calls``
    counts distinct call ids.  The distinct count is planned as a partial
    aggregate on (agent, day, call) first, so a shared login holding most of the
    calls is spread by call id before its per-day counts are summed.
    """
    inputs = load_inputs(spark, base_dir)
    calls = cold_ops.recent_unknown_calls(inputs.call_evals, as_of, policy)
    daily = (calls.groupBy("agent_id", F.to_date("call_time").alias("call_date"))
             .agg(F.countDistinct("call_id").alias("calls")))
    # One pass over the call log: the daily rows are marked by a left join with
    # the skilled staff ids instead of being split into two scanned branches.
    skilled = (inputs.agent_skills.where(is_staff("agent_id", policy))
               .select("agent_id").distinct().withColumn("_skilled", F.lit(True)))
    staff = F.coalesce(is_staff("agent_id", policy), F.lit(False))
    reason = F.when(staff, F.lit("no_skill_row")).otherwise(F.lit("no_staff_prefix"))
    return (daily.join(skilled, "agent_id", "left").where(F.col("_skilled").isNull())
            .select("agent_id", reason.alias("reason"), "call_date", "calls"))


UNKNOWN_AGENT_BACKLOG_SQL = f"""
SELECT agent_id,
       CASE WHEN starts_with(agent_id, '4') THEN 'no_skill_row' ELSE 'no_staff_prefix' END AS reason,
       CAST(call_time AS DATE) AS call_date, count(DISTINCT call_id) AS calls
FROM call_evals
WHERE call_time > {DEFAULT_CUTOFF} AND upper(sensor_key) = 'TLS' AND unknown_agent = 1
  AND NOT coalesce(starts_with(agent_id, '4')
                   AND agent_id IN (SELECT agent_id FROM agent_skills WHERE agent_id IS NOT NULL), false)
GROUP BY agent_id, CAST(call_time AS DATE)"""


def uncovered_call_vdns(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Routing numbers taking calls that no live routed unit serves."""
    inputs = load_inputs(spark, base_dir)
    live_names = ops.active_models(inputs, policy).select(folded("unit_name").alias("_key")).distinct()
    served = (inputs.vdn_routes.where(F.col("vdn").isNotNull())
              .join(live_names, folded("unit_name") == F.col("_key"), "left_semi").select("vdn").distinct())
    calls = inputs.call_evals.where(F.col("vdn").isNotNull()).join(served, "vdn", "left_anti")
    unique = calls.select("vdn", "call_id", "agent_id", "call_time").distinct()
    return unique.groupBy("vdn").agg(F.count(F.lit(1)).alias("calls"),
                                     F.countDistinct("agent_id").alias("agents"),
                                     F.max("call_time").alias("last_call_time"))


UNCOVERED_CALL_VDNS_SQL = with_ctes(LIVE_CTES, """
SELECT vdn, count(DISTINCT call_id) AS calls, count(DISTINCT agent_id) AS agents, max(call_time) AS last_call_time
FROM call_evals
WHERE vdn IS NOT NULL AND vdn NOT IN (
  SELECT r.vdn FROM vdn_routes r JOIN live_units l ON upper(r.unit_name) = upper(l.unit_name)
  WHERE r.vdn IS NOT NULL)
GROUP BY vdn""")
