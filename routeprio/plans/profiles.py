"""Data-quality and history reports over the inputs, run before a refresh.

They read one or two inputs each and reduce them with partial aggregates; the
catalogue tables (units, routes, activations) are small and joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeprio import schemas
from routeprio.functions.labels import folded, label_in
from routeprio.functions.rules import matrix_covers
from routeprio.operators import scoring as ops
from routeprio.plans.reference_sql import LIVE_CTES, with_ctes
from routeprio.policy import DEFAULT_POLICY, Policy
from routeprio.sources.tables import load_inputs

# --- scores -------------------------------------------------------------------


def score_quality_by_model(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per scoring model: rows, agents, NULL and out-of-range percentiles, repeated agents, live."""
    inputs = load_inputs(spark, base_dir)
    scores = inputs.model_scores
    p = F.col("percentile")
    per_agent = scores.groupBy("model_id", "agent_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(p.isNull()).alias("_nulls"),
        F.count_if((p < 0) | (p > 1)).alias("_out"))
    per_model = per_agent.groupBy("model_id").agg(
        F.sum("_n").alias("rows"), F.count("agent_id").alias("agents"),
        F.sum("_nulls").alias("null_percentiles"), F.sum("_out").alias("out_of_range"),
        F.count_if(F.col("_n") > 1).alias("repeated_agents"))
    live_ids = (ops.active_models(inputs, policy).where(F.col("model_id").isNotNull())
                .select("model_id").distinct().withColumn("live", F.lit(True)))
    return (per_model.join(live_ids, "model_id", "left")
            .select("model_id", F.col("rows").cast("bigint").alias("rows"), "agents",
                    F.col("null_percentiles").cast("bigint").alias("null_percentiles"),
                    F.col("out_of_range").cast("bigint").alias("out_of_range"), "repeated_agents",
                    F.coalesce("live", F.lit(False)).alias("live")))


SCORE_QUALITY_BY_MODEL_SQL = with_ctes(LIVE_CTES, """
SELECT s.model_id, count(*) AS rows, count(DISTINCT s.agent_id) AS agents,
       count(*) FILTER (WHERE s.percentile IS NULL) AS null_percentiles,
       count(*) FILTER (WHERE s.percentile < 0 OR s.percentile > 1) AS out_of_range,
       (SELECT count(*) FROM (SELECT agent_id FROM model_scores r WHERE r.model_id = s.model_id
                              GROUP BY agent_id HAVING count(*) > 1)) AS repeated_agents,
       coalesce(s.model_id IN (SELECT model_id FROM live_units WHERE model_id IS NOT NULL), false) AS live
FROM model_scores s GROUP BY s.model_id""")


def conflicting_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agents scored twice by one model with different percentiles."""
    scores = load_inputs(spark, base_dir).model_scores
    grouped = scores.groupBy("model_id", "agent_id").agg(
        F.min("percentile").alias("min_percentile"), F.max("percentile").alias("max_percentile"),
        F.count(F.lit(1)).alias("rows"))
    return grouped.where(F.col("min_percentile") < F.col("max_percentile"))


CONFLICTING_MODEL_SCORES_SQL = """
SELECT model_id, agent_id, min(percentile) AS min_percentile, max(percentile) AS max_percentile, count(*) AS rows
FROM model_scores GROUP BY model_id, agent_id HAVING count(DISTINCT percentile) >= 2"""


# --- skills -------------------------------------------------------------------


def skill_quality_by_line(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per upper-cased line: rows, agents, NULL, unrecognised and repeated skills."""
    skills = load_inputs(spark, base_dir).agent_skills.withColumn("_line", folded("line"))
    skill = F.col("skill")
    per_agent = skills.groupBy("_line", "agent_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(skill.isNull()).alias("_nulls"),
        F.count_if(skill.isNotNull() & ~matrix_covers("line", "skill", policy)).alias("_unrecognised"),
        F.countDistinct(F.upper(skill)).alias("_skills"))
    return per_agent.groupBy(F.col("_line").alias("line")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count("agent_id").alias("agents"),
        F.sum("_nulls").cast("bigint").alias("null_skills"),
        F.sum("_unrecognised").cast("bigint").alias("unrecognised"),
        F.count_if(F.col("_skills") >= 2).alias("multi_skill_agents"))


SKILL_QUALITY_BY_LINE_SQL = """
WITH k AS (SELECT upper(line) AS line, agent_id, skill,
                  coalesce((upper(line) = 'NONFTTH_FIXE' AND upper(skill) IN ('OR_FIXE', 'ARGENT_FIXE', 'METAL_FIXE'))
                    OR (upper(line) = 'NONFTTH_MOBILE' AND upper(skill) IN ('OR_MOBILE', 'ARGENT_MOBILE', 'METAL_MOBILE'))
                    OR (upper(line) = 'FTTH' AND upper(skill) IN ('TLV_FTTH', 'OR_FIXE', 'ARGENT_FIXE', 'METAL_FIXE',
                                                                 'OR_MOBILE', 'ARGENT_MOBILE', 'METAL_MOBILE')),
                    false) AS known
           FROM agent_skills)
SELECT line, count(*) AS rows, count(DISTINCT agent_id) AS agents,
       count(*) FILTER (WHERE skill IS NULL) AS null_skills,
       count(*) FILTER (WHERE skill IS NOT NULL AND NOT known) AS unrecognised,
       (SELECT count(*) FROM (SELECT agent_id FROM k k2 WHERE k2.line IS NOT DISTINCT FROM k.line
                              GROUP BY agent_id HAVING count(DISTINCT upper(skill)) >= 2)) AS multi_skill_agents
FROM k GROUP BY line"""


def multi_skill_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agents holding several skills on one line."""
    skills = load_inputs(spark, base_dir).agent_skills
    usable = skills.where(F.col("line").isNotNull() & F.col("skill").isNotNull())
    grouped = usable.groupBy("agent_id", folded("line").alias("line")).agg(
        F.countDistinct(F.upper("skill")).alias("skills"),
        F.min(F.upper("skill")).alias("lowest_skill"),
        F.max(F.upper("skill")).alias("highest_skill"))
    return grouped.where(F.col("skills") >= 2)


MULTI_SKILL_AGENTS_SQL = """
SELECT agent_id, upper(line) AS line, count(DISTINCT upper(skill)) AS skills,
       min(upper(skill)) AS lowest_skill, max(upper(skill)) AS highest_skill
FROM agent_skills WHERE line IS NOT NULL AND skill IS NOT NULL
GROUP BY agent_id, upper(line) HAVING count(DISTINCT upper(skill)) >= 2"""


# --- units, routes and activations --------------------------------------------


def shared_vdns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routing numbers served by more than one unit name (ignoring case)."""
    routes = load_inputs(spark, base_dir).vdn_routes.where(F.col("vdn").isNotNull())
    grouped = routes.groupBy("vdn").agg(F.countDistinct(folded("unit_name")).alias("units"))
    return grouped.where(F.col("units") >= 2)


SHARED_VDNS_SQL = """
SELECT vdn, count(DISTINCT upper(unit_name)) AS units FROM vdn_routes
WHERE vdn IS NOT NULL GROUP BY vdn HAVING count(DISTINCT upper(unit_name)) >= 2"""


def orphan_activation_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activated unit ids missing from the unit catalogue."""
    inputs = load_inputs(spark, base_dir)
    orphans = inputs.unit_activations.join(inputs.routing_units.select("unit_id"), "unit_id", "left_anti")
    return orphans.groupBy("unit_id").agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("activated_at").alias("last_activated_at"))


ORPHAN_ACTIVATION_UNITS_SQL = """
SELECT unit_id, count(*) AS rows, max(activated_at) AS last_activated_at FROM unit_activations
WHERE unit_id NOT IN (SELECT unit_id FROM routing_units) GROUP BY unit_id"""


def activation_snapshots(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per snapshot time: activation rows, distinct units and routed units."""
    inputs = load_inputs(spark, base_dir)
    routed = (inputs.routing_units.where(label_in("unit_name", policy.unit_lines))
              .select("unit_id").distinct().withColumn("_routed", F.lit(True)))
    acts = inputs.unit_activations.where(F.col("activated_at").isNotNull()).join(routed, "unit_id", "left")
    return acts.groupBy("activated_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("unit_id").alias("units"),
        F.countDistinct(F.when(F.col("_routed"), F.col("unit_id"))).alias("routed_units"))


ACTIVATION_SNAPSHOTS_SQL = """
SELECT activated_at, count(*) AS rows, count(DISTINCT unit_id) AS units,
       count(DISTINCT CASE WHEN unit_id IN (SELECT unit_id FROM routing_units
                                            WHERE upper(unit_name) IN ('TELCO_FRANCE_FIXE', 'TELCO_FRANCE_FTTH',
                                                                       'TELCO_FRANCE_MOBILE'))
                           THEN unit_id END) AS routed_units
FROM unit_activations WHERE activated_at IS NOT NULL GROUP BY activated_at"""


def model_activation_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each unit and its model version was live."""
    inputs = load_inputs(spark, base_dir)
    periods = (inputs.unit_activations.where(F.col("activated_at").isNotNull())
               .groupBy("unit_id").agg(F.min("activated_at").alias("first_activated_at"),
                                       F.max("activated_at").alias("last_activated_at"),
                                       F.countDistinct("activated_at").alias("snapshots")))
    return inputs.routing_units.join(periods, "unit_id").select(
        "unit_id", "unit_name", "model_id", "first_activated_at", "last_activated_at", "snapshots")


MODEL_ACTIVATION_PERIODS_SQL = """
SELECT u.unit_id, u.unit_name, u.model_id, min(a.activated_at) AS first_activated_at,
       max(a.activated_at) AS last_activated_at, count(DISTINCT a.activated_at) AS snapshots
FROM routing_units u JOIN unit_activations a ON a.unit_id = u.unit_id
WHERE a.activated_at IS NOT NULL GROUP BY u.unit_id, u.unit_name, u.model_id"""


def activation_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units switched on or off at each snapshot compared with the previous one.

    The ordered list of snapshot times is the only global step: it holds one
    row per snapshot, not per activation, and pairs each time with the one
    before it.  Unit sets are then compared with two anti joins.
    """
    inputs = load_inputs(spark, base_dir)
    members = (inputs.unit_activations.where(F.col("activated_at").isNotNull())
               .select("activated_at", "unit_id").distinct())
    times = members.select("activated_at").distinct()
    previous = times.withColumn("prev_at", F.lag("activated_at").over(Window.orderBy("activated_at")))
    current = members.join(previous, "activated_at")
    switched_on = current.join(
        members.select(F.col("activated_at").alias("prev_at"), "unit_id"), ["prev_at", "unit_id"], "left_anti"
    ).select("activated_at", "unit_id", F.lit("on").alias("change"))
    earlier = (previous.where(F.col("prev_at").isNotNull())
               .join(members.select(F.col("activated_at").alias("prev_at"), "unit_id"), "prev_at"))
    switched_off = earlier.join(members, ["activated_at", "unit_id"], "left_anti").select(
        "activated_at", "unit_id", F.lit("off").alias("change"))
    names = inputs.routing_units.select("unit_id", "unit_name")
    return switched_on.unionByName(switched_off).join(names, "unit_id", "left").select(
        "activated_at", "unit_id", "change", "unit_name")


ACTIVATION_CHANGE_LOG_SQL = """
WITH m AS (SELECT DISTINCT activated_at, unit_id FROM unit_activations WHERE activated_at IS NOT NULL),
t AS (SELECT activated_at, lag(activated_at) OVER (ORDER BY activated_at) AS prev_at
      FROM (SELECT DISTINCT activated_at FROM m)),
changes AS (
  SELECT m.activated_at, m.unit_id, 'on' AS change FROM m JOIN t USING (activated_at)
  WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.activated_at = t.prev_at AND p.unit_id = m.unit_id)
  UNION ALL
  SELECT t.activated_at, p.unit_id, 'off' AS change FROM t JOIN m p ON p.activated_at = t.prev_at
  WHERE NOT EXISTS (SELECT 1 FROM m c WHERE c.activated_at = t.activated_at AND c.unit_id = p.unit_id))
SELECT c.activated_at, c.unit_id, c.change, u.unit_name
FROM changes c LEFT JOIN routing_units u ON u.unit_id = c.unit_id"""


# --- the priority table -------------------------------------------------------


def target_rows_by_evaluator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, agents and newest stamp per evaluator, split into routed and agent-wide rows."""
    table = load_inputs(spark, base_dir).agent_priorities
    return table.groupBy("evaluator_instance", F.col("vdn").isNotNull().alias("routed")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("agent_id").alias("agents"),
        F.max("active_datetime").alias("latest"))


TARGET_ROWS_BY_EVALUATOR_SQL = """
SELECT evaluator_instance, vdn IS NOT NULL AS routed, count(*) AS rows, count(DISTINCT agent_id) AS agents,
       max(active_datetime) AS latest
FROM agent_priorities GROUP BY evaluator_instance, vdn IS NOT NULL"""


def evaluator_priority_diff(spark: SparkSession, base_dir: str, base: str = "default",
                            other: str = "pilot") -> DataFrame:
    """Per agent and VDN held by both evaluators, each one's best priority and the difference."""
    table = load_inputs(spark, base_dir).agent_priorities
    ev = F.col("evaluator_instance")
    rows = table.where(F.col("vdn").isNotNull() & ev.isin(base, other))
    grouped = rows.groupBy("agent_id", "vdn").agg(
        F.max(ev == base).alias("_has_base"), F.max(ev == other).alias("_has_other"),
        F.min(F.when(ev == base, F.col("virtual_priority"))).alias("default_priority"),
        F.min(F.when(ev == other, F.col("virtual_priority"))).alias("pilot_priority"))
    return grouped.where(F.col("_has_base") & F.col("_has_other")).select(
        "agent_id", "vdn", "default_priority", "pilot_priority",
        (F.col("pilot_priority") - F.col("default_priority")).alias("diff"))


EVALUATOR_PRIORITY_DIFF_SQL = """
SELECT agent_id, vdn, min(virtual_priority) FILTER (WHERE evaluator_instance = 'default') AS default_priority,
       min(virtual_priority) FILTER (WHERE evaluator_instance = 'pilot') AS pilot_priority,
       min(virtual_priority) FILTER (WHERE evaluator_instance = 'pilot')
         - min(virtual_priority) FILTER (WHERE evaluator_instance = 'default') AS diff
FROM agent_priorities WHERE vdn IS NOT NULL AND evaluator_instance IN ('default', 'pilot')
GROUP BY agent_id, vdn
HAVING bool_or(evaluator_instance = 'default') AND bool_or(evaluator_instance = 'pilot')"""


# --- inputs -------------------------------------------------------------------


def input_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and NULL first columns of the seven inputs; a missing or mistyped input fails."""
    inputs = load_inputs(spark, base_dir)
    parts = []
    for name, schema in schemas.INPUTS.items():
        first = schema.fields[0].name
        parts.append(inputs.table(name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(first).isNull()).alias("null_first")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


INPUT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {schema.fields[0].name} IS NULL) "
    f"AS null_first FROM {name}"
    for name, schema in schemas.INPUTS.items())
