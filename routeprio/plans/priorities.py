"""Runnable stages of the priority refresh, each reading the inputs under ``base_dir``.

Every function takes ``(spark, base_dir)`` plus optional parameters and returns
a lazy DataFrame.  The ``*_SQL`` constants state, in DuckDB SQL over views named
after the inputs, what each stage returns for the default run date; the tests
compare both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeprio.functions.labels import is_mobile_vdn, is_staff, line_of_unit
from routeprio.operators import cold_start as cold_ops
from routeprio.operators import publish as publish_ops
from routeprio.operators import scoring as ops
from routeprio.operators.relational import null_aware_anti_join
from routeprio.plans.reference_sql import COLD_CTES, FRESH_CTES, LIVE_CTES, SCORED_CTES, with_ctes
from routeprio.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from routeprio.sources.tables import load_inputs

# --- live models -------------------------------------------------------------


def latest_activation_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest activation time: it selects the live units and stamps published rows."""
    acts = load_inputs(spark, base_dir).unit_activations
    return acts.agg(F.max("activated_at").alias("active_datetime"))


LATEST_ACTIVATION_TIME_SQL = "SELECT max(activated_at) AS active_datetime FROM unit_activations"


def latest_snapshot_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activation rows of the newest snapshot."""
    return ops.latest_snapshot_units(load_inputs(spark, base_dir))


LATEST_SNAPSHOT_UNITS_SQL = """
SELECT unit_id, activated_at FROM unit_activations
WHERE activated_at = (SELECT max(activated_at) FROM unit_activations)"""


def active_models(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Scoring models of the routed units live in the newest snapshot."""
    return ops.active_models(load_inputs(spark, base_dir), policy)


ACTIVE_MODELS_SQL = with_ctes(LIVE_CTES, "SELECT model_id, unit_name FROM live_units")


def active_model_scores(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every score row of the live models; a live model without scores gives one NULL row."""
    return ops.active_model_scores(load_inputs(spark, base_dir), policy)


ACTIVE_MODEL_SCORES_SQL = with_ctes(LIVE_CTES, "SELECT model_id, unit_name, agent_id, percentile FROM ams")


# --- scored agents -----------------------------------------------------------


def scored_agent_vdns(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Live score rows on every VDN of their unit, with the unit's product line."""
    return ops.scored_agent_vdns(load_inputs(spark, base_dir), policy)


SCORED_AGENT_VDNS_SQL = with_ctes(SCORED_CTES, "SELECT * FROM sav")


def scored_agent_skills(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Expanded score rows with the agent's own skills on the unit's line."""
    return ops.scored_agent_skills(load_inputs(spark, base_dir), policy)


SCORED_AGENT_SKILLS_SQL = with_ctes(SCORED_CTES, "SELECT * FROM sas")


def ftth_skill_borrowing(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """FTTH rows without a skill row borrow the agent's Mobile or Fixe skill, by VDN."""
    return ops.ftth_skill_borrowing(load_inputs(spark, base_dir), policy)


FTTH_SKILL_BORROWING_SQL = with_ctes(SCORED_CTES, "SELECT * FROM fsb")


def matrix_priority(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Priority from the line x skill x percentile-band matrix; misses stay NULL."""
    return ops.matrix_priorities(load_inputs(spark, base_dir), policy)


MATRIX_PRIORITY_SQL = with_ctes(SCORED_CTES, "SELECT * FROM mp")


def scored_priorities(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Priority of each scored agent on each VDN, with the percentile fallback for misses."""
    return ops.scored_priorities(load_inputs(spark, base_dir), policy)


SCORED_PRIORITIES_SQL = with_ctes(
    SCORED_CTES, "SELECT model_id, unit_name, agent_id, percentile, vdn, line, skill, priority FROM sp")


# --- unknown agents ----------------------------------------------------------


def recent_unknown_callers(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Agents the evaluator failed to recognise on recent TLS calls, with call counts."""
    return cold_ops.recent_unknown_callers(load_inputs(spark, base_dir), as_of, policy)


RECENT_UNKNOWN_CALLERS_SQL = with_ctes(COLD_CTES, """
SELECT agent_id, count(DISTINCT call_id) AS calls, max(call_time) AS last_call_time
FROM recent_unknown GROUP BY agent_id""")


def unknown_agents(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Skill rows of staff agents with recent unknown calls and no live score."""
    return cold_ops.unknown_agents(load_inputs(spark, base_dir), as_of, policy)


UNKNOWN_AGENTS_SQL = with_ctes(LIVE_CTES + "," + COLD_CTES, "SELECT * FROM unknown")


def cold_start_routes(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct agent, line, skill and VDN of unknown agents, before their priority."""
    return cold_ops.cold_start_routes(load_inputs(spark, base_dir), as_of, policy)


COLD_START_ROUTES_SQL = with_ctes(LIVE_CTES + "," + COLD_CTES, "SELECT DISTINCT * FROM cold_routes")


def cold_start_priorities(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Smallest skill-only priority per unknown agent and VDN."""
    return cold_ops.cold_start_priorities(load_inputs(spark, base_dir), as_of, policy)


COLD_START_PRIORITIES_SQL = with_ctes(LIVE_CTES + "," + COLD_CTES, "SELECT * FROM cold")


def cold_start_rule_misses(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unknown agents' skills that no cold-start rule covers."""
    return cold_ops.cold_start_rule_misses(load_inputs(spark, base_dir), as_of, policy)


COLD_START_RULE_MISSES_SQL = with_ctes(LIVE_CTES + "," + COLD_CTES, """
SELECT line, skill, count(*) AS rows, count(DISTINCT agent_id) AS agents FROM unknown
WHERE NOT coalesce((upper(line) = 'FTTH' AND upper(skill) IN ('TLV_FTTH'))
   OR (upper(line) = 'NONFTTH_MOBILE' AND upper(skill) IN ('OR_MOBILE', 'ARGENT_MOBILE', 'METAL_MOBILE'))
   OR (upper(line) = 'NONFTTH_FIXE' AND upper(skill) IN ('OR_FIXE', 'ARGENT_FIXE', 'METAL_FIXE')), false)
GROUP BY line, skill""")


def unscored_skilled_agents(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Skilled agents with no score under any live model (SQL NOT IN semantics)."""
    inputs = load_inputs(spark, base_dir)
    skilled = inputs.agent_skills.select("agent_id").distinct()
    return null_aware_anti_join(skilled, cold_ops.live_scored_ids(inputs, policy), "agent_id")


UNSCORED_SKILLED_AGENTS_SQL = with_ctes(LIVE_CTES, """
SELECT DISTINCT agent_id FROM agent_skills WHERE agent_id NOT IN (SELECT agent_id FROM ams)""")


def staff_skilled_agents(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Skilled staff agents (the cold-start population) and their number of lines."""
    skills = load_inputs(spark, base_dir).agent_skills
    return (skills.where(is_staff("agent_id", policy))
            .groupBy("agent_id").agg(F.countDistinct(F.upper("line")).alias("lines")))


STAFF_SKILLED_AGENTS_SQL = """
SELECT agent_id, count(DISTINCT upper(line)) AS lines FROM agent_skills
WHERE starts_with(agent_id, '4') GROUP BY agent_id"""


# --- fresh rows and publishing steps -----------------------------------------


def fresh_priority_rows(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The rows one refresh publishes, stamped with the newest activation time."""
    return publish_ops.fresh_priority_rows(load_inputs(spark, base_dir), as_of, policy)


FRESH_PRIORITY_ROWS_SQL = with_ctes(FRESH_CTES, "SELECT * FROM fresh")


def publish_preview(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Routed fresh rows for review before publishing, placeholder agents included."""
    return fresh_priority_rows(spark, base_dir, as_of, policy).where(F.col("vdn").isNotNull())


PUBLISH_PREVIEW_SQL = with_ctes(FRESH_CTES, "SELECT * FROM fresh WHERE vdn IS NOT NULL")


def null_priority_rows(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fresh rows that would be published without a priority."""
    return fresh_priority_rows(spark, base_dir, as_of, policy).where(F.col("virtual_priority").isNull())


NULL_PRIORITY_ROWS_SQL = with_ctes(FRESH_CTES, "SELECT * FROM fresh WHERE virtual_priority IS NULL")


def target_after_route_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """The priority table with its routed rows cleared."""
    return publish_ops.target_after_route_delete(load_inputs(spark, base_dir).agent_priorities)


TARGET_AFTER_ROUTE_DELETE_SQL = "SELECT * FROM agent_priorities WHERE vdn IS NULL"


def priority_table_append(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The priority table just after the fresh rows are appended, placeholders still in."""
    inputs = load_inputs(spark, base_dir)
    kept = publish_ops.target_after_route_delete(inputs.agent_priorities)
    return publish_ops.append_rows(kept, publish_ops.fresh_priority_rows(inputs, as_of, policy))


PRIORITY_TABLE_APPEND_SQL = with_ctes(FRESH_CTES, """
SELECT * FROM agent_priorities WHERE vdn IS NULL
UNION ALL SELECT * FROM fresh""")


def remove_routed_sentinels(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The priority table without placeholder agents on routed rows."""
    return publish_ops.remove_routed_sentinels(load_inputs(spark, base_dir).agent_priorities, policy)


REMOVE_ROUTED_SENTINELS_SQL = """
SELECT * FROM agent_priorities
WHERE NOT coalesce(agent_id IN ('-1', '!') AND vdn IS NOT NULL, false)"""


# --- catalogue views ---------------------------------------------------------


def unit_lines(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Product line of each routing unit (NULL for units that are not routed)."""
    units = load_inputs(spark, base_dir).routing_units
    return units.select("unit_id", "unit_name", line_of_unit("unit_name", policy).alias("line"))


UNIT_LINES_SQL = "SELECT unit_id, unit_name, " + \
    "CASE upper(unit_name) WHEN 'TELCO_FRANCE_FIXE' THEN 'NonFTTH_Fixe' WHEN 'TELCO_FRANCE_FTTH' THEN 'FTTH' " + \
    "WHEN 'TELCO_FRANCE_MOBILE' THEN 'NonFTTH_Mobile' END AS line FROM routing_units"


def mobile_vdn_routes(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Routes on the mobile VDNs, which decide Mobile versus Fixe borrowing."""
    routes = load_inputs(spark, base_dir).vdn_routes
    return routes.where(is_mobile_vdn("vdn", policy))


MOBILE_VDN_ROUTES_SQL = """
SELECT unit_name, vdn FROM vdn_routes
WHERE vdn IN (1028, 1029, 1051, 1052, 1055, 1056, 1059, 1060,
              11028, 11029, 11051, 11052, 11055, 11056, 11059, 11060)"""

