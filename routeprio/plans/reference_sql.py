"""Shared building blocks of the reference SQL used to test the refresh queries.

Each query module keeps its own reference SQL as a top-level constant next to
the query's code; the constants are composed from the common table expressions
below.  The SQL runs in DuckDB over views named after the inputs and is written
independently of the Spark code: rule bands as explicit intervals, borrowing as
correlated subqueries and "no live score" as a literal ``NOT IN``.
"""

from __future__ import annotations

# Look-back cutoff of the default run date 2026-12-31: midnight five days earlier.
DEFAULT_CUTOFF = "TIMESTAMP '2026-12-26 00:00:00'"

MOBILE_VDN_LIST = "1028, 1029, 1051, 1052, 1055, 1056, 1059, 1060, 11028, 11029, 11051, 11052, 11055, 11056, 11059, 11060"

LINE_OF_UNIT = """CASE upper({u}) WHEN 'TELCO_FRANCE_FIXE' THEN 'NonFTTH_Fixe'
                          WHEN 'TELCO_FRANCE_FTTH' THEN 'FTTH'
                          WHEN 'TELCO_FRANCE_MOBILE' THEN 'NonFTTH_Mobile' END"""

UNIT_OF_LINE = """CASE upper({l}) WHEN 'FTTH' THEN 'telco_france_FTTH'
                          WHEN 'NONFTTH_FIXE' THEN 'telco_france_Fixe'
                          WHEN 'NONFTTH_MOBILE' THEN 'telco_france_Mobile' END"""

# Live routed units and their scores.
LIVE_CTES = """
latest AS (SELECT max(activated_at) AS t FROM unit_activations),
live_units AS (
  SELECT u.unit_id, u.unit_name, u.model_id FROM routing_units u
  WHERE upper(u.unit_name) IN ('TELCO_FRANCE_FIXE', 'TELCO_FRANCE_FTTH', 'TELCO_FRANCE_MOBILE')
    AND u.unit_name NOT ILIKE '%telco_france_Care%' AND u.unit_name NOT ILIKE '%root_mu%'
    AND u.unit_name NOT ILIKE '%catch-all-mu%' AND u.unit_name NOT ILIKE '%Retention%'
    AND u.unit_id IN (SELECT unit_id FROM unit_activations
                      WHERE activated_at = (SELECT t FROM latest))
),
ams AS (
  SELECT m.model_id, m.unit_name, s.agent_id, s.percentile
  FROM live_units m LEFT JOIN model_scores s ON s.model_id = m.model_id
)"""

# Expansion to VDNs, skills, borrowing and the matrix.
SCORED_CTES = LIVE_CTES + """,
sav AS (
  SELECT a.model_id, a.unit_name, a.agent_id, a.percentile, r.vdn,
         """ + LINE_OF_UNIT.format(u="a.unit_name") + """ AS line
  FROM ams a LEFT JOIN vdn_routes r ON upper(r.unit_name) = upper(a.unit_name)
),
sas AS (
  SELECT v.*, k.line AS skill_tag, k.skill
  FROM sav v LEFT JOIN agent_skills k ON k.agent_id = v.agent_id AND upper(k.line) = upper(v.line)
),
tagged AS (
  SELECT model_id, unit_name, agent_id, percentile, vdn, line,
         CASE WHEN skill_tag IS NOT NULL THEN skill_tag
              WHEN vdn IN (""" + MOBILE_VDN_LIST + """) THEN 'MobileFTTH'
              WHEN line = 'FTTH' THEN 'FixeFTTH' END AS skill_tag,
         skill
  FROM sas
),
fsb AS (
  SELECT t.model_id, t.unit_name, t.agent_id, t.percentile, t.vdn, t.line, t.skill_tag,
         CASE WHEN t.skill IS NOT NULL THEN t.skill
              WHEN t.line = 'FTTH' AND t.skill_tag = 'MobileFTTH' THEN
                (SELECT min(upper(k.skill)) FROM agent_skills k
                 WHERE k.agent_id = t.agent_id AND upper(k.line) = 'NONFTTH_MOBILE')
              WHEN t.line = 'FTTH' AND t.skill_tag = 'FixeFTTH' AND t.vdn IS NOT NULL
                   AND t.vdn NOT IN (""" + MOBILE_VDN_LIST + """) THEN
                (SELECT min(upper(k.skill)) FROM agent_skills k
                 WHERE k.agent_id = t.agent_id AND upper(k.line) = 'NONFTTH_FIXE')
         END AS skill
  FROM tagged t
),
bands(line, band, lo, hi, lo_in, hi_in) AS (VALUES
  ('NONFTTH_FIXE', 0, 0.0, 0.3, true, false), ('NONFTTH_FIXE', 1, 0.3, 0.5, true, false),
  ('NONFTTH_FIXE', 2, 0.5, 0.8, true, false), ('NONFTTH_FIXE', 3, 0.8, 1.0, true, true),
  ('NONFTTH_MOBILE', 0, 0.0, 0.3, true, false), ('NONFTTH_MOBILE', 1, 0.3, 0.5, true, false),
  ('NONFTTH_MOBILE', 2, 0.5, 0.7, true, false), ('NONFTTH_MOBILE', 3, 0.7, 1.0, true, true),
  ('FTTH', 0, 0.0, 0.3, true, true), ('FTTH', 1, 0.3, 0.5, false, true),
  ('FTTH', 2, 0.5, 0.7, false, true), ('FTTH', 3, 0.7, 1.0, false, true)
),
cells(line, skill, p0, p1, p2, p3) AS (VALUES
  ('NONFTTH_FIXE', 'OR_FIXE', 2, 1, 0, 0), ('NONFTTH_FIXE', 'ARGENT_FIXE', 3, 2, 1, 0),
  ('NONFTTH_FIXE', 'METAL_FIXE', 3, 2, 1, 0),
  ('NONFTTH_MOBILE', 'OR_MOBILE', 3, 2, 1, 0), ('NONFTTH_MOBILE', 'ARGENT_MOBILE', 4, 3, 1, 0),
  ('NONFTTH_MOBILE', 'METAL_MOBILE', 5, 4, 2, 1),
  ('FTTH', 'TLV_FTTH', 3, 2, 1, 0), ('FTTH', 'OR_FIXE', 3, 2, 1, 0), ('FTTH', 'ARGENT_FIXE', 4, 3, 2, 0),
  ('FTTH', 'METAL_FIXE', 5, 4, 3, 0), ('FTTH', 'OR_MOBILE', 3, 2, 1, 0),
  ('FTTH', 'ARGENT_MOBILE', 4, 3, 2, 0), ('FTTH', 'METAL_MOBILE', 5, 4, 3, 0)
),
mp AS (
  SELECT f.*,
         (SELECT CASE b.band WHEN 0 THEN c.p0 WHEN 1 THEN c.p1 WHEN 2 THEN c.p2 ELSE c.p3 END
          FROM cells c JOIN bands b ON b.line = c.line
          WHERE c.line = upper(f.line) AND c.skill = upper(f.skill)
            AND (f.percentile > CAST(b.lo AS DOUBLE) OR (b.lo_in AND f.percentile = CAST(b.lo AS DOUBLE)))
            AND (f.percentile < CAST(b.hi AS DOUBLE) OR (b.hi_in AND f.percentile = CAST(b.hi AS DOUBLE)))
         ) AS priority
  FROM fsb f
),
sp AS (
  SELECT model_id, unit_name, agent_id, percentile, vdn, line, skill, priority AS matrix_priority,
         coalesce(priority,
                  CASE WHEN percentile >= 0.7 AND percentile <= 1.0 THEN 0
                       WHEN percentile >= 0.5 AND percentile < 0.7 THEN 1
                       WHEN percentile >= 0.0 AND percentile < 0.5 THEN 3 END) AS priority
  FROM mp
)"""

# Unknown agents and their skill-only priorities, for the default run date.
COLD_CTES = """
recent_unknown AS (
  SELECT * FROM call_evals
  WHERE call_time > """ + DEFAULT_CUTOFF + """ AND upper(sensor_key) = 'TLS' AND unknown_agent = 1
),
unknown AS (
  SELECT k.agent_id, k.line, k.skill, """ + UNIT_OF_LINE.format(l="k.line") + """ AS unit_name
  FROM agent_skills k
  WHERE starts_with(k.agent_id, '4')
    AND k.agent_id NOT IN (SELECT agent_id FROM ams)
    AND k.agent_id IN (SELECT agent_id FROM recent_unknown)
),
cold_routes AS (
  SELECT u.agent_id, u.line, u.skill, r.vdn
  FROM unknown u LEFT JOIN vdn_routes r ON upper(r.unit_name) = upper(u.unit_name)
),
cold AS (
  SELECT agent_id, vdn, CAST(min(CASE
           WHEN upper(line) = 'FTTH' AND upper(skill) = 'TLV_FTTH' THEN 1
           WHEN upper(line) = 'NONFTTH_MOBILE' AND upper(skill) = 'OR_MOBILE' THEN 1
           WHEN upper(line) = 'NONFTTH_MOBILE' AND upper(skill) = 'ARGENT_MOBILE' THEN 2
           WHEN upper(line) = 'NONFTTH_MOBILE' AND upper(skill) = 'METAL_MOBILE' THEN 3
           WHEN upper(line) = 'NONFTTH_FIXE' AND upper(skill) = 'OR_FIXE' THEN 1
           WHEN upper(line) = 'NONFTTH_FIXE' AND upper(skill) = 'ARGENT_FIXE' THEN 2
           WHEN upper(line) = 'NONFTTH_FIXE' AND upper(skill) = 'METAL_FIXE' THEN 3 END) AS INTEGER) AS priority
  FROM cold_routes GROUP BY agent_id, vdn
)"""

FRESH_CTES = SCORED_CTES + "," + COLD_CTES + """,
fresh AS (
  SELECT DISTINCT agent_id, CAST(NULL AS VARCHAR) AS agent_group, CAST(priority AS INTEGER) AS virtual_priority,
         (SELECT t FROM latest) AS active_datetime, 'default' AS evaluator_instance, vdn
  FROM (SELECT agent_id, priority, vdn FROM sp UNION ALL SELECT agent_id, priority, vdn FROM cold)
)"""


def with_ctes(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip()

# The refresh replayed at every activation snapshot: priorities as all units ever live give them,
# joined with the units live at each time, and cold start as seen from each time.
_EVER_LIVE = LIVE_CTES.replace("\n                      WHERE activated_at = (SELECT t FROM latest)", "\n                      WHERE activated_at IS NOT NULL")
HISTORY_CTES = SCORED_CTES.replace(LIVE_CTES, _EVER_LIVE) + """,
times AS (SELECT t, row_number() OVER (ORDER BY t) AS n FROM (SELECT DISTINCT activated_at AS t FROM unit_activations
                                                             WHERE activated_at IS NOT NULL)),
live_at AS (SELECT DISTINCT a.activated_at AS t, u.model_id, u.unit_name
            FROM unit_activations a JOIN live_units u ON u.unit_id = a.unit_id WHERE a.activated_at IS NOT NULL),
scored_at AS (SELECT l.t, p.agent_id, p.vdn, p.priority FROM live_at l
              JOIN (SELECT model_id, unit_name, agent_id, vdn, min(priority) AS priority FROM sp GROUP BY ALL) p
              ON p.model_id = l.model_id AND p.unit_name = l.unit_name),
complete AS (SELECT DISTINCT t FROM times WHERE t NOT IN (
               SELECT l.t FROM live_at l WHERE NOT EXISTS (SELECT 1 FROM model_scores s WHERE s.model_id = l.model_id))),
flagged_at AS (SELECT DISTINCT x.t, c.agent_id FROM times x JOIN complete USING (t) JOIN call_evals c
               ON c.recorded_at < x.t AND c.call_time > CAST(CAST(x.t AS DATE) - INTERVAL 5 DAY AS TIMESTAMP)
               WHERE upper(c.sensor_key) = 'TLS' AND c.unknown_agent = 1 AND starts_with(c.agent_id, '4')),
unscored_at AS (SELECT f.* FROM flagged_at f ANTI JOIN (SELECT DISTINCT l.t, s.agent_id FROM live_at l
                                                       JOIN model_scores s ON s.model_id = l.model_id) s
                ON s.t = f.t AND s.agent_id = f.agent_id),
cold_at AS (SELECT u.t, u.agent_id, r.vdn, CASE upper(k.line) || '/' || upper(k.skill)
              WHEN 'FTTH/TLV_FTTH' THEN 1 WHEN 'NONFTTH_MOBILE/OR_MOBILE' THEN 1 WHEN 'NONFTTH_MOBILE/ARGENT_MOBILE' THEN 2
              WHEN 'NONFTTH_MOBILE/METAL_MOBILE' THEN 3 WHEN 'NONFTTH_FIXE/OR_FIXE' THEN 1 WHEN 'NONFTTH_FIXE/ARGENT_FIXE' THEN 2
              WHEN 'NONFTTH_FIXE/METAL_FIXE' THEN 3 END AS priority
            FROM unscored_at u JOIN agent_skills k ON k.agent_id = u.agent_id
            JOIN vdn_routes r ON upper(r.unit_name) = upper(""" + UNIT_OF_LINE.format(l="k.line") + """)),
held AS (SELECT t, agent_id, vdn, CAST(min(priority) AS INTEGER) AS priority
         FROM (SELECT * FROM scored_at UNION ALL SELECT * FROM cold_at)
         WHERE vdn IS NOT NULL AND agent_id NOT IN ('-1', '!') GROUP BY ALL HAVING min(priority) IS NOT NULL),
runs AS (SELECT h.*, x.n, x.n - row_number() OVER (PARTITION BY h.agent_id, h.vdn, h.priority ORDER BY x.n) AS run
         FROM held h JOIN times x USING (t)),
periods AS (SELECT agent_id, vdn, priority, min(t) AS valid_from, (SELECT y.t FROM times y WHERE y.n = max(r.n) + 1) AS valid_to
            FROM runs r GROUP BY agent_id, vdn, priority, run)"""
