"""Reports to consult before a rule or a model version changes everyone's priority.

Each function takes ``(spark, base_dir)`` and returns a DataFrame; its ``*_SQL``
states in DuckDB SQL what it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeprio.functions.labels import folded, is_routed_unit, is_sentinel, label_eq, unit_of_line
from routeprio.operators import scoring as ops
from routeprio.operators.cold_start import skill_only_priorities
from routeprio.operators.relational import dealt_out
from routeprio.plans.reference_sql import SCORED_CTES, UNIT_OF_LINE, with_ctes
from routeprio.policy import DEFAULT_POLICY, LineRules, Policy
from routeprio.sources.store import VersionedTable, run_folder, temporary
from routeprio.sources.tables import load_inputs

# --- band edges -----------------------------------------------------------------

#: A running sum over percentiles is taken within so many slices of [0, 1], and over their totals.
SLICES = 1024


def _differs_at(edge: int, rules: LineRules) -> Column:
    """Whether the row's skill has different priorities in the bands below and above an edge."""
    skills = [skill.upper() for skill, values in rules.priorities.items() if values[edge] != values[edge + 1]]
    return F.upper("skill").isin(skills)


def _nearest_rows(rows: DataFrame, line: str, rules: LineRules) -> DataFrame:
    """Per agent and inner edge of a line, the percentiles nearest to the edge, on each side, that moving it could concern."""
    bounds = (0.0, *rules.bands.edges, 1.0)
    at = F.col("percentile")
    nearest = []
    for edge in range(3):
        low, now, high = bounds[edge:edge + 3]
        above = at >= now if rules.bands.closed == "low" else at > now
        concerned = _differs_at(edge, rules) & at.between(low, high)
        nearest += [F.max(F.when(concerned & ~above, at)).alias(f"below_{edge}"),
                    F.min(F.when(concerned & above, at)).alias(f"above_{edge}")]
    per_agent = rows.where(label_eq("line", line)).groupBy("agent_id").agg(*nearest)
    sides = F.array(*[F.struct(F.lit(edge + 1).alias("edge"), F.col(f"{side}_{edge}").alias("percentile"), F.lit(side == "above").alias("above"))
                      for edge in range(3) for side in ("below", "above")])
    return per_agent.select(F.lit(line).alias("line"), F.inline(sides)).where("percentile is not null")


def band_edge_planning(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For every percentile that an inner band edge could move to, how many agents would get another priority.

    Moving an edge concerns the rows between its old and its new place whose skill
    has different priorities in the two bands beside it.  An agent is concerned as soon as the
    edge passes their nearest such row, so running sums over a histogram of nearest
    rows answer for all places at once.
    """
    inputs = load_inputs(spark, base_dir)
    rows = ops.ftth_skill_borrowing(inputs, policy).select("agent_id", "line", "percentile", "skill").distinct()
    with_edges, nearest = [], None
    for line, rules in policy.matrix.items():
        found = _nearest_rows(rows, line, rules)
        nearest = found if nearest is None else nearest.unionByName(found)
        bounds = (0.0, *rules.bands.edges, 1.0)
        with_edges += [(line, edge, *bounds[edge - 1:edge + 2], rules.bands.closed == "low") for edge in (1, 2, 3)]
    edges = F.broadcast(spark.createDataFrame(
        with_edges, "line string, edge int, _low double, edge_now double, _high double, _owns_upper boolean"))
    places = rows.select("line", "percentile").distinct().join(edges, "line").where("percentile > _low and percentile < _high").select(
        "line", "edge", "percentile", F.lit(0).alias("below"), F.lit(0).alias("above"), F.lit(True).alias("place"))
    passed = nearest.select("line", "edge", "percentile", F.when(~F.col("above"), 1).otherwise(0).alias("below"),
                            F.when(F.col("above"), 1).otherwise(0).alias("above"), F.lit(False).alias("place"))
    histogram = places.unionByName(passed).groupBy("line", "edge", "percentile").agg(
        F.sum("below").alias("below"), F.sum("above").alias("above"), F.max("place").alias("place")).withColumn(
        "_slice", F.floor(F.col("percentile") * SLICES))

    keys = ["line", "edge"]
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    totals = histogram.groupBy(*keys, "_slice").agg(F.sum("below").alias("_b"), F.sum("above").alias("_a")).select(
        *keys, "_slice", F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_below_before"),
        F.coalesce(F.sum("_a").over(before), F.lit(0)).alias("_above_before"), F.sum("_b").over(whole).alias("_below_all"))
    within = Window.partitionBy(*keys, "_slice").orderBy("percentile").rowsBetween(Window.unboundedPreceding, 0)
    summed = histogram.select("*", F.sum("below").over(within).alias("_b"), F.sum("above").over(within).alias("_a")).join(
        totals, [*keys, "_slice"]).join(edges, keys).where("place")
    # Rows exactly at the new edge belong to the band above it, or below it, as they do today.
    up = F.col("_above_before") + F.col("_a") - F.when(F.col("_owns_upper"), F.col("above")).otherwise(0)
    down = F.col("_below_all") - F.col("_below_before") - F.col("_b") + F.when(F.col("_owns_upper"), F.col("below")).otherwise(0)
    moved_up = F.col("percentile") > F.col("edge_now")
    agents = F.when(moved_up, up).when(F.col("percentile") < F.col("edge_now"), down).otherwise(0)
    return summed.select("line", "edge", "edge_now", F.col("percentile").alias("moved_to"), agents.cast("long").alias("agents"))


BAND_EDGE_PLANNING_SQL = with_ctes(SCORED_CTES + """,
edges(line, edge, lo, edge_now, hi) AS (VALUES
  ('NonFTTH_Fixe', 1, 0.0::DOUBLE, 0.3::DOUBLE, 0.5::DOUBLE), ('NonFTTH_Fixe', 2, 0.3, 0.5, 0.8), ('NonFTTH_Fixe', 3, 0.5, 0.8, 1.0),
  ('NonFTTH_Mobile', 1, 0.0, 0.3, 0.5), ('NonFTTH_Mobile', 2, 0.3, 0.5, 0.7), ('NonFTTH_Mobile', 3, 0.5, 0.7, 1.0),
  ('FTTH', 1, 0.0, 0.3, 0.5), ('FTTH', 2, 0.3, 0.5, 0.7), ('FTTH', 3, 0.5, 0.7, 1.0)),
places AS (SELECT DISTINCT e.*, m.percentile AS moved_to FROM mp m JOIN edges e ON e.line = m.line
           WHERE m.percentile > e.lo AND m.percentile < e.hi),
ranked AS (SELECT DISTINCT m.agent_id, m.line, m.percentile, m.priority, c.p0, c.p1, c.p2, c.p3
           FROM mp m JOIN cells c ON c.line = upper(m.line) AND c.skill = upper(m.skill) WHERE m.priority IS NOT NULL),
moved AS (SELECT p.line, p.edge, p.edge_now, p.moved_to, r.agent_id, r.priority, r.percentile AS x, r.p0, r.p1, r.p2, r.p3,
                 CASE WHEN p.edge = 1 THEN p.moved_to ELSE 0.3 END::DOUBLE AS e1, CASE WHEN p.edge = 2 THEN p.moved_to ELSE 0.5 END::DOUBLE AS e2,
                 CASE WHEN p.edge = 3 THEN p.moved_to WHEN p.line = 'NonFTTH_Fixe' THEN 0.8 ELSE 0.7 END::DOUBLE AS e3
          FROM places p JOIN ranked r ON r.line = p.line),
changed AS (SELECT *, CASE WHEN line = 'FTTH' THEN CASE WHEN x <= e1 THEN p0 WHEN x <= e2 THEN p1 WHEN x <= e3 THEN p2 ELSE p3 END
                           ELSE CASE WHEN x < e1 THEN p0 WHEN x < e2 THEN p1 WHEN x < e3 THEN p2 ELSE p3 END END AS new_priority FROM moved)""", """
SELECT p.line, CAST(p.edge AS INTEGER) AS edge, p.edge_now, p.moved_to, count(DISTINCT c.agent_id) AS agents
FROM places p LEFT JOIN changed c ON c.line = p.line AND c.edge = p.edge AND c.moved_to = p.moved_to AND c.new_priority <> c.priority
GROUP BY ALL""")


# --- cold-start rules ---------------------------------------------------------------


def cold_start_rule_backtest(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How the skill-only rules would have placed agents who do have a score, against the priority their score gives.

    Agents are counted by VDN and both priorities; a side without a priority is NULL.
    They are counted on one VDN of each kind, and the counts hold for all of that kind.
    """
    inputs = load_inputs(spark, base_dir)
    kinds = ops.vdn_kinds(inputs.vdn_routes, policy)
    routes = ops.routes_of_kinds(inputs.vdn_routes, kinds)
    known = ops.live_scores(inputs, policy).select("agent_id").where(
        F.col("agent_id").isNotNull() & ~is_sentinel("agent_id", policy)).distinct()
    skills = inputs.agent_skills.join(known, "agent_id", "left_semi").withColumn("unit_name", unit_of_line("line", policy))
    by_skill = skill_only_priorities(skills, routes, policy).select("agent_id", "vdn", F.lit(True).alias("_rule"), "priority")
    by_score = ops.scored_priorities(inputs, policy, routes=routes).where(F.col("agent_id").isNotNull() & ~is_sentinel("agent_id", policy)).select(
        "agent_id", "vdn", F.lit(False).alias("_rule"), "priority")
    # Routes multiply the rows: dealt out first, a task holds the groups of its own share only.
    pairs = dealt_out(by_skill.unionByName(by_score).where("vdn is not null"), "agent_id", "vdn").groupBy("agent_id", "vdn").agg(
        F.min(F.when(F.col("_rule"), F.col("priority"))).alias("cold_start_priority"),
        F.min(F.when(~F.col("_rule"), F.col("priority"))).alias("model_priority"))
    counted = pairs.groupBy(F.col("vdn").alias("kind"), "cold_start_priority", "model_priority").agg(F.count("*").alias("agents"))
    return counted.join(F.broadcast(kinds), "kind").select("vdn", "cold_start_priority", "model_priority", "agents")


COLD_START_RULE_BACKTEST_SQL = with_ctes(SCORED_CTES + """,
known AS (SELECT DISTINCT agent_id FROM ams WHERE agent_id NOT IN ('-1', '!')),
by_skill AS (SELECT k.agent_id, r.vdn, min(CASE upper(k.line) || '/' || upper(k.skill)
               WHEN 'FTTH/TLV_FTTH' THEN 1 WHEN 'NONFTTH_MOBILE/OR_MOBILE' THEN 1 WHEN 'NONFTTH_MOBILE/ARGENT_MOBILE' THEN 2
               WHEN 'NONFTTH_MOBILE/METAL_MOBILE' THEN 3 WHEN 'NONFTTH_FIXE/OR_FIXE' THEN 1 WHEN 'NONFTTH_FIXE/ARGENT_FIXE' THEN 2
               WHEN 'NONFTTH_FIXE/METAL_FIXE' THEN 3 END) AS p
             FROM agent_skills k JOIN known USING (agent_id)
             JOIN vdn_routes r ON upper(r.unit_name) = upper(""" + UNIT_OF_LINE.format(l="k.line") + """)
             WHERE r.vdn IS NOT NULL GROUP BY ALL),
by_score AS (SELECT s.agent_id, s.vdn, min(s.priority) AS p FROM sp s JOIN known USING (agent_id) WHERE s.vdn IS NOT NULL GROUP BY ALL)""", """
SELECT coalesce(a.vdn, b.vdn) AS vdn, CAST(a.p AS INTEGER) AS cold_start_priority, CAST(b.p AS INTEGER) AS model_priority, count(*) AS agents
FROM by_skill a FULL JOIN by_score b ON a.agent_id = b.agent_id AND a.vdn = b.vdn GROUP BY ALL""")


# --- score drift ----------------------------------------------------------------------

#: Size of a stored quantile sketch; ranks read from one are off by about 0.0015 at most.
SKETCH_SIZE = 4096
_SUMMARIES = T.StructType([T.StructField("model_id", T.LongType()), T.StructField("scores", T.LongType()), T.StructField("sketch", T.BinaryType())])


def summarise_scores(scores: DataFrame, table: VersionedTable) -> None:
    """Store a count and a quantile sketch of each model's percentiles.

    A model without scores keeps the summary it had, so that old scores can be deleted.
    """
    found = scores.where("percentile is not null").groupBy("model_id").agg(
        F.count("*").alias("scores"), F.kll_sketch_agg_double("percentile", SKETCH_SIZE).alias("sketch"))
    with temporary(table.spark, found, "summaries") as new:
        if table.exists():
            table.overwrite(table.read().join(new, "model_id", "left_anti").unionByName(new))
        else:
            table.overwrite(new)


def score_drift_between_versions(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                                 root: str | None = None) -> DataFrame:
    """How far each model version's percentiles are spread differently from those of all earlier versions of its unit.

    ``drift`` is the greatest difference, over all percentiles, of the shares of
    scores up to there (0: same spread, 1: no overlap), within 0.01.  It comes from the summaries
    under ``root`` alone, which are brought up to date first.
    """
    inputs = load_inputs(spark, base_dir)
    first = inputs.unit_activations.groupBy("unit_id").agg(F.min("activated_at").alias("_first")).where("_first is not null")
    versions = (inputs.routing_units.where(is_routed_unit("unit_name", policy) & F.col("model_id").isNotNull())
                .join(first, "unit_id").withColumn("_name", folded("unit_name")))
    table = VersionedTable(spark, root or run_folder(spark, "score_summaries"), _SUMMARIES)
    summarise_scores(inputs.model_scores.join(F.broadcast(versions.select("model_id").distinct()), "model_id", "left_semi"), table)
    summed = versions.join(table.read(), "model_id")
    earlier = summed.select("_name", F.col("_first").alias("_since"), F.col("unit_id").alias("_unit"),
                            F.col("scores").alias("_scores"), F.col("sketch").alias("_sketch"))
    pairs = summed.join(earlier, "_name").where("_since < _first or (_since = _first and _unit < unit_id)")
    based = pairs.groupBy("unit_id", "unit_name", "model_id", "scores").agg(
        F.sum("_scores").alias("baseline_scores"), F.first("sketch").alias("sketch"), F.kll_merge_agg_double("_sketch").alias("_base"))
    # With the middle of every thousandth of each side, shares are counts of values.
    ranks = F.lit([(place + 0.5) / 1000 for place in range(1000)])
    spread = based.select("*", F.kll_sketch_get_quantile_double("sketch", ranks).alias("_own"),
                          F.kll_sketch_get_quantile_double("_base", ranks).alias("_old"))
    apart = F.transform(F.array_distinct(F.concat("_own", "_old")), lambda x: F.abs(
        F.size(F.filter("_own", lambda own: own <= x)) - F.size(F.filter("_old", lambda old: old <= x))) / 1000)
    return spread.select("unit_id", "unit_name", "model_id", "scores", "baseline_scores", F.array_max(apart).alias("drift"))


EXACT_SCORE_DRIFT_SQL = with_ctes("""
versions AS (SELECT u.unit_id, u.unit_name, u.model_id, min(a.activated_at) AS first FROM routing_units u
             JOIN unit_activations a ON a.unit_id = u.unit_id
             WHERE upper(u.unit_name) IN ('TELCO_FRANCE_FIXE', 'TELCO_FRANCE_FTTH', 'TELCO_FRANCE_MOBILE') AND u.model_id IS NOT NULL
             GROUP BY ALL HAVING min(a.activated_at) IS NOT NULL),
rows AS (SELECT v.unit_id, v.unit_name, v.model_id, s.percentile AS x, true AS own FROM versions v
         JOIN model_scores s ON s.model_id = v.model_id WHERE s.percentile IS NOT NULL
         UNION ALL
         SELECT v.unit_id, v.unit_name, v.model_id, s.percentile, false FROM versions v
         JOIN versions e ON upper(e.unit_name) = upper(v.unit_name) AND (e.first, e.unit_id) < (v.first, v.unit_id)
         JOIN model_scores s ON s.model_id = e.model_id WHERE s.percentile IS NOT NULL),
steps AS (SELECT *, count(*) FILTER (WHERE own) OVER w AS a, count(*) FILTER (WHERE NOT own) OVER w AS b,
                 count(*) FILTER (WHERE own) OVER (PARTITION BY unit_id) AS n, count(*) FILTER (WHERE NOT own) OVER (PARTITION BY unit_id) AS m
          FROM rows WINDOW w AS (PARTITION BY unit_id ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""", """
SELECT unit_id, unit_name, model_id, n AS scores, m AS baseline_scores, max(abs(a / n - b / m)) AS drift
FROM steps WHERE n > 0 AND m > 0 GROUP BY ALL""")
