"""Audits of one refresh: what it would publish, where rules miss, how scores spread.

All of them aggregate the refresh's own intermediate frames, so each one costs
the refresh plan plus one partial-aggregate shuffle.  Distinct counts go through
Spark's two-level distinct aggregation (grouped by key and value first), so a
hot VDN or agent is split by value before it reaches one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeprio.functions.labels import folded, is_mobile_vdn, line_of_unit
from routeprio.functions.rules import line_band
from routeprio.operators import cold_start as cold_ops
from routeprio.operators import publish as publish_ops
from routeprio.operators import scoring as ops
from routeprio.plans.reference_sql import FRESH_CTES, LIVE_CTES, SCORED_CTES, with_ctes
from routeprio.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from routeprio.sources.tables import load_inputs


def _fresh(spark: SparkSession, base_dir: str, as_of: date, policy: Policy) -> DataFrame:
    return publish_ops.fresh_priority_rows(load_inputs(spark, base_dir), as_of, policy)


# --- fresh rows ---------------------------------------------------------------


def priority_key_counts(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fresh rows per agent and routed VDN; more than one means conflicting priorities."""
    fresh = _fresh(spark, base_dir, as_of, policy)
    return fresh.where(F.col("vdn").isNotNull()).groupBy("agent_id", "vdn").agg(F.count(F.lit(1)).alias("n"))


PRIORITY_KEY_COUNTS_SQL = with_ctes(FRESH_CTES, """
SELECT agent_id, vdn, count(*) AS n FROM fresh WHERE vdn IS NOT NULL GROUP BY agent_id, vdn""")


def conflicting_priorities(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Agent and VDN pairs that would be published with two or more different priorities."""
    fresh = _fresh(spark, base_dir, as_of, policy).where(F.col("vdn").isNotNull())
    grouped = fresh.groupBy("agent_id", "vdn").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("virtual_priority").alias("min_priority"),
        F.max("virtual_priority").alias("max_priority"),
        F.max(F.col("virtual_priority").isNull()).alias("has_null"),
    )
    return grouped.where((F.col("min_priority") < F.col("max_priority"))
                         | (F.col("has_null") & F.col("min_priority").isNotNull()))


CONFLICTING_PRIORITIES_SQL = with_ctes(FRESH_CTES, """
SELECT agent_id, vdn, count(*) AS rows, min(virtual_priority) AS min_priority,
       max(virtual_priority) AS max_priority, bool_or(virtual_priority IS NULL) AS has_null
FROM fresh WHERE vdn IS NOT NULL GROUP BY agent_id, vdn
HAVING count(DISTINCT virtual_priority) + max(CASE WHEN virtual_priority IS NULL THEN 1 ELSE 0 END) >= 2""")


def priority_distribution(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fresh rows per priority level, to spot a skewed or broken refresh."""
    fresh = _fresh(spark, base_dir, as_of, policy)
    return fresh.groupBy("virtual_priority").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("agent_id").alias("agents"),
        F.count("vdn").alias("routed_rows"),
    )


PRIORITY_DISTRIBUTION_SQL = with_ctes(FRESH_CTES, """
SELECT virtual_priority, count(*) AS rows, count(DISTINCT agent_id) AS agents, count(vdn) AS routed_rows
FROM fresh GROUP BY virtual_priority""")


def vdn_priority_summary(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Agents per routing number and priority level."""
    fresh = _fresh(spark, base_dir, as_of, policy).where(F.col("vdn").isNotNull())
    return fresh.groupBy("vdn", "virtual_priority").agg(F.countDistinct("agent_id").alias("agents"))


VDN_PRIORITY_SUMMARY_SQL = with_ctes(FRESH_CTES, """
SELECT vdn, virtual_priority, count(DISTINCT agent_id) AS agents
FROM fresh WHERE vdn IS NOT NULL GROUP BY vdn, virtual_priority""")


def top_agents_per_vdn(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                       policy: Policy = DEFAULT_POLICY, top: int = 10) -> DataFrame:
    """The ``top`` best-ranked agents per routing number.

    The rank filter becomes a window group limit that Spark also applies before
    the shuffle, so a VDN with millions of agents sends at most ``top`` rows per
    task to the final ranking.
    """
    fresh = _fresh(spark, base_dir, as_of, policy)
    best = (fresh.where(F.col("vdn").isNotNull() & F.col("agent_id").isNotNull()
                        & F.col("virtual_priority").isNotNull())
            .groupBy("vdn", "agent_id").agg(F.min("virtual_priority").alias("virtual_priority")))
    order = Window.partitionBy("vdn").orderBy("virtual_priority", "agent_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("vdn", F.col("rank").cast("int").alias("rank"), "agent_id", "virtual_priority")


TOP_AGENTS_PER_VDN_SQL = with_ctes(FRESH_CTES, """
SELECT vdn, CAST(rank AS INTEGER) AS rank, agent_id, virtual_priority FROM (
  SELECT vdn, agent_id, virtual_priority,
         row_number() OVER (PARTITION BY vdn ORDER BY virtual_priority, agent_id) AS rank
  FROM (SELECT vdn, agent_id, min(virtual_priority) AS virtual_priority FROM fresh
        WHERE vdn IS NOT NULL AND agent_id IS NOT NULL AND virtual_priority IS NOT NULL
        GROUP BY vdn, agent_id))
WHERE rank <= 10""")


def agent_routing_profile(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per agent: routed VDNs, best and worst priority, conflicting VDNs, cold start."""
    inputs = load_inputs(spark, base_dir)

    def rows(frame: DataFrame, cold_start: bool) -> DataFrame:
        return frame.select("agent_id", "vdn", F.col("priority").cast("int").alias("priority"),
                            F.lit(cold_start).alias("cold_start"))

    routed = rows(ops.scored_priorities(inputs, policy), False).unionByName(
        rows(cold_ops.cold_start_priorities(inputs, as_of, policy), True)).where(F.col("agent_id").isNotNull())
    # Repeated rows change none of these, so the rows need no distinct first.
    per_vdn = routed.groupBy("agent_id", "vdn").agg(
        F.min("priority").alias("best"), F.max("priority").alias("worst"), F.max("cold_start").alias("cold_start"))
    return per_vdn.groupBy("agent_id").agg(
        F.count("vdn").alias("vdns"),
        F.min("best").alias("best_priority"),
        F.max("worst").alias("worst_priority"),
        F.count_if(F.col("vdn").isNotNull() & (F.col("best") < F.col("worst"))).alias("conflicting_vdns"),
        F.max("cold_start").alias("cold_start"))


AGENT_ROUTING_PROFILE_SQL = with_ctes(FRESH_CTES, """
SELECT f.agent_id, count(DISTINCT f.vdn) AS vdns, min(f.virtual_priority) AS best_priority,
       max(f.virtual_priority) AS worst_priority,
       (SELECT count(*) FROM (SELECT vdn FROM fresh g WHERE g.agent_id = f.agent_id AND g.vdn IS NOT NULL
                              GROUP BY vdn HAVING count(DISTINCT virtual_priority) >= 2)) AS conflicting_vdns,
       f.agent_id IN (SELECT agent_id FROM cold WHERE agent_id IS NOT NULL) AS cold_start
FROM fresh f WHERE f.agent_id IS NOT NULL GROUP BY f.agent_id""")


def cold_start_summary(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unknown agents per routing number and skill-only priority."""
    cold = cold_ops.cold_start_priorities(load_inputs(spark, base_dir), as_of, policy)
    return cold.groupBy("vdn", "priority").agg(F.count(F.lit(1)).alias("agents"))


COLD_START_SUMMARY_SQL = with_ctes(FRESH_CTES, "SELECT vdn, priority, count(*) AS agents FROM cold GROUP BY vdn, priority")


# --- rule coverage --------------------------------------------------------------


def matrix_hit_counts(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How often each line, skill and priority cell of the matrix fires."""
    rows = ops.matrix_priorities(load_inputs(spark, base_dir), policy).where(F.col("priority").isNotNull())
    return rows.groupBy(folded("line").alias("line"), folded("skill").alias("skill"), "priority").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("agent_id").alias("agents"))


MATRIX_HIT_COUNTS_SQL = with_ctes(SCORED_CTES, """
SELECT upper(line) AS line, upper(skill) AS skill, priority, count(*) AS rows, count(DISTINCT agent_id) AS agents
FROM mp WHERE priority IS NOT NULL GROUP BY upper(line), upper(skill), priority""")


def fallback_usage(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How often the percentile-only fallback decided a scored priority, by line and result."""
    rows = ops.scored_priorities(load_inputs(spark, base_dir), policy, keep_matrix=True)
    return rows.where(F.col("matrix_priority").isNull()).groupBy("line", "priority").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("agent_id").alias("agents"))


FALLBACK_USAGE_SQL = with_ctes(SCORED_CTES, """
SELECT line, priority, count(*) AS n, count(DISTINCT agent_id) AS agents
FROM sp WHERE matrix_priority IS NULL GROUP BY line, priority""")


def skill_gaps(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Scored rows still without a skill after borrowing, per line."""
    rows = ops.ftth_skill_borrowing(load_inputs(spark, base_dir), policy).where(F.col("skill").isNull())
    return rows.groupBy("line").agg(F.count(F.lit(1)).alias("rows"),
                                    F.countDistinct("agent_id").alias("agents"),
                                    F.count("skill_tag").alias("tagged"))


SKILL_GAPS_SQL = with_ctes(SCORED_CTES, """
SELECT line, count(*) AS rows, count(DISTINCT agent_id) AS agents, count(skill_tag) AS tagged
FROM fsb WHERE skill IS NULL GROUP BY line""")


def unmatched_skill_audit(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All skill rows of scored agents with a matrix miss, to find gaps in the matrix."""
    inputs = load_inputs(spark, base_dir)
    missed = (ops.matrix_priorities(inputs, policy).where(F.col("priority").isNull())
              .select("agent_id").distinct())
    return inputs.agent_skills.join(missed, "agent_id", "left_semi")


UNMATCHED_SKILL_AUDIT_SQL = with_ctes(SCORED_CTES, """
SELECT * FROM agent_skills WHERE agent_id IN (SELECT agent_id FROM mp WHERE priority IS NULL)""")


# --- score distribution -----------------------------------------------------


def percentile_band_distribution(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows and agents per percentile band of each live model, by the line's own edges."""
    scores = ops.active_model_scores(load_inputs(spark, base_dir), policy).where(F.col("agent_id").isNotNull())
    scores = scores.withColumn("_line", line_of_unit("unit_name", policy))
    band = line_band("_line", "percentile", policy)
    return scores.groupBy("model_id", "unit_name", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("agent_id").alias("agents"))


PERCENTILE_BAND_DISTRIBUTION_SQL = with_ctes(LIVE_CTES, """
SELECT model_id, unit_name, band, count(*) AS rows, count(DISTINCT agent_id) AS agents FROM (
  SELECT model_id, unit_name, agent_id, CAST(CASE
    WHEN percentile IS NULL OR percentile < 0 OR percentile > 1 THEN 0
    WHEN upper(unit_name) = 'TELCO_FRANCE_FIXE' THEN
      CASE WHEN percentile < 0.3 THEN 1 WHEN percentile < 0.5 THEN 2 WHEN percentile < 0.8 THEN 3 ELSE 4 END
    WHEN upper(unit_name) = 'TELCO_FRANCE_MOBILE' THEN
      CASE WHEN percentile < 0.3 THEN 1 WHEN percentile < 0.5 THEN 2 WHEN percentile < 0.7 THEN 3 ELSE 4 END
    WHEN upper(unit_name) = 'TELCO_FRANCE_FTTH' THEN
      CASE WHEN percentile <= 0.3 THEN 1 WHEN percentile <= 0.5 THEN 2 WHEN percentile <= 0.7 THEN 3 ELSE 4 END
    ELSE 0 END AS INTEGER) AS band
  FROM ams WHERE agent_id IS NOT NULL)
GROUP BY model_id, unit_name, band""")


# Percentiles where rule order decides the band.
BAND_EDGES = (0.0, 0.3, 0.5, 0.7, 0.8, 1.0)


def band_edge_scores(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Live score rows lying exactly on a band edge, per unit and edge."""
    scores = ops.active_model_scores(load_inputs(spark, base_dir), policy)
    return (scores.where(F.col("percentile").isin(list(BAND_EDGES)))
            .groupBy("unit_name", "percentile").agg(F.count(F.lit(1)).alias("rows")))


BAND_EDGE_SCORES_SQL = with_ctes(LIVE_CTES, """
SELECT unit_name, percentile, count(*) AS rows FROM ams
WHERE percentile IN (0.0::DOUBLE, 0.3::DOUBLE, 0.5::DOUBLE, 0.7::DOUBLE, 0.8::DOUBLE, 1.0::DOUBLE)
GROUP BY unit_name, percentile""")


def approx_live_percentile_quartiles(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each live model's percentiles (rank error <= n / accuracy)."""
    scores = ops.active_model_scores(load_inputs(spark, base_dir), policy).where(F.col("percentile").isNotNull())
    q = F.percentile_approx("percentile", [0.25, 0.5, 0.75], accuracy)
    return (scores.groupBy("model_id", "unit_name").agg(q.alias("_q"))
            .select("model_id", "unit_name", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def score_shift_between_versions(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How each agent's percentile moved from a unit's previous model version to its live one.

    The previous version of a live unit is the other unit of the same name
    (ignoring case) that was active most recently; ties go to the larger unit id.
    """
    inputs = load_inputs(spark, base_dir)
    live = ops.live_units(inputs, policy).select(
        F.col("unit_id").alias("live_unit_id"), "unit_name", F.col("model_id").alias("live_model_id"))
    last_active = (inputs.unit_activations.where(F.col("activated_at").isNotNull())
                   .groupBy("unit_id").agg(F.max("activated_at").alias("_last")))
    candidates = inputs.routing_units.join(last_active, "unit_id").select(
        F.col("unit_id").alias("_prev_unit_id"), folded("unit_name").alias("_name_key"),
        F.col("model_id").alias("previous_model_id"), "_last")
    latest_first = Window.partitionBy("live_unit_id").orderBy(F.col("_last").desc(), F.col("_prev_unit_id").desc())
    pairs = (live.join(candidates, (folded(live.unit_name) == candidates._name_key)
                       & (candidates._prev_unit_id != live.live_unit_id))
             .withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") == 1)
             .select("live_unit_id", "unit_name", "live_model_id", "previous_model_id"))
    wanted = (pairs.select(F.col("live_model_id").alias("model_id"))
              .unionByName(pairs.select(F.col("previous_model_id").alias("model_id"))).distinct())
    best = (inputs.model_scores.where(F.col("percentile").isNotNull())
            .join(wanted, "model_id", "left_semi")
            .groupBy("model_id", "agent_id").agg(F.min("percentile").alias("p")))
    live_side = pairs.join(best.withColumnRenamed("model_id", "live_model_id")
                           .withColumnRenamed("p", "live_percentile"), "live_model_id")
    prev_side = best.select(F.col("model_id").alias("previous_model_id"), "agent_id",
                            F.col("p").alias("previous_percentile"))
    joined = live_side.join(prev_side, ["previous_model_id", "agent_id"])
    return joined.select("unit_name", "live_model_id", "previous_model_id", "agent_id", "live_percentile",
                         "previous_percentile",
                         (F.col("live_percentile") - F.col("previous_percentile")).alias("delta"))


SCORE_SHIFT_BETWEEN_VERSIONS_SQL = with_ctes(LIVE_CTES + """,
last_active AS (SELECT unit_id, max(activated_at) AS last FROM unit_activations
                WHERE activated_at IS NOT NULL GROUP BY unit_id),
pairs AS (
  SELECT l.unit_name, l.model_id AS live_model_id, c.model_id AS previous_model_id FROM (
    SELECT l.unit_id AS lid, c.unit_id AS cid,
           row_number() OVER (PARTITION BY l.unit_id ORDER BY a.last DESC, c.unit_id DESC) AS rn
    FROM live_units l JOIN routing_units c ON upper(c.unit_name) = upper(l.unit_name) AND c.unit_id <> l.unit_id
    JOIN last_active a ON a.unit_id = c.unit_id) x
  JOIN live_units l ON l.unit_id = x.lid JOIN routing_units c ON c.unit_id = x.cid
  WHERE x.rn = 1),
best AS (SELECT model_id, agent_id, min(percentile) AS p FROM model_scores
         WHERE percentile IS NOT NULL GROUP BY model_id, agent_id)""", """
SELECT p.unit_name, p.live_model_id, p.previous_model_id, l.agent_id, l.p AS live_percentile,
       v.p AS previous_percentile, l.p - v.p AS delta
FROM pairs p JOIN best l ON l.model_id = p.live_model_id
JOIN best v ON v.model_id = p.previous_model_id AND v.agent_id = l.agent_id""")


# --- routing coverage ---------------------------------------------------------


def live_unit_route_counts(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per live routed unit: VDNs served, mobile ones, NULL and repeated routes."""
    inputs = load_inputs(spark, base_dir)
    live = ops.live_units(inputs, policy)
    routes = inputs.vdn_routes.select(folded("unit_name").alias("_key"),
                                      F.col("unit_name").alias("_route_name"), "vdn")
    joined = live.join(routes, folded(live.unit_name) == routes._key, "left")
    matched = F.col("_route_name").isNotNull()
    return joined.groupBy("unit_id", "model_id", "unit_name").agg(
        F.countDistinct("vdn").alias("vdns"),
        F.countDistinct(F.when(is_mobile_vdn("vdn", policy), F.col("vdn"))).alias("mobile_vdns"),
        F.count_if(matched & F.col("vdn").isNull()).alias("null_routes"),
        (F.count("_route_name") - F.countDistinct(F.when(matched, F.struct("_route_name", "vdn"))))
        .alias("repeated_routes"),
    ).drop("unit_id")


LIVE_UNIT_ROUTE_COUNTS_SQL = with_ctes(LIVE_CTES, """
SELECT l.model_id, l.unit_name,
       count(DISTINCT r.vdn) AS vdns,
       count(DISTINCT CASE WHEN r.vdn IN (1028, 1029, 1051, 1052, 1055, 1056, 1059, 1060, 11028, 11029,
                                          11051, 11052, 11055, 11056, 11059, 11060) THEN r.vdn END) AS mobile_vdns,
       count(CASE WHEN r.unit_name IS NOT NULL AND r.vdn IS NULL THEN 1 END) AS null_routes,
       count(r.unit_name) - count(DISTINCT CASE WHEN r.unit_name IS NOT NULL
                                                THEN r.unit_name || '|' || coalesce(CAST(r.vdn AS VARCHAR), '<null>') END)
         AS repeated_routes
FROM live_units l LEFT JOIN vdn_routes r ON upper(r.unit_name) = upper(l.unit_name)
GROUP BY l.unit_id, l.model_id, l.unit_name""")
