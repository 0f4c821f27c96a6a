"""Decision tables compiled into Spark SQL expressions.

Every rule table of the policy becomes one expression, built as SQL
text and parsed once by Spark: no join against a rule table, no Python per row,
and one call into the JVM instead of hundreds of small column constructions.
Labels are compared through ``upper``; the percentile band is computed once per
line branch, so each row evaluates a handful of comparisons.

Arguments are column names of the frame the result is used on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeprio.policy import Bands, Policy


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A back-quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def step_sql(p: str, edges, values, closed: str) -> str:
    """SQL for the value of the band of ``p`` in [0, 1]; NULL for NULL or out-of-range input.

    ``edges`` are the inner band edges in rising order, ``values`` one more than
    them.  ``closed='low'`` puts an edge into the band above it, ``'high'`` into
    the band below it.
    """
    if len(values) != len(edges) + 1:
        raise ValueError("need one value more than edges")
    p = ident(p)
    op = "<" if closed == "low" else "<="
    arms = [f"WHEN {p} IS NULL OR {p} < 0D OR {p} > 1D THEN NULL"]
    arms += [f"WHEN {p} {op} {float(edge)!r}D THEN {value}" for edge, value in zip(edges, values[:-1])]
    return f"CASE {' '.join(arms)} ELSE {values[-1]} END"


def band_sql(p: str, bands: Bands) -> str:
    return step_sql(p, bands.edges, (0, 1, 2, 3), bands.closed)


def matrix_priority_sql(line: str, skill: str, percentile: str, policy: Policy) -> str:
    """A line's skills are looked up in a constant map.

    With a ``CASE`` arm for each skill and band, the code generated for a row gets longer
    than the JVM compiles, and every row is interpreted.
    """
    line_arms = []
    for line_name, rules in policy.matrix.items():
        by_skill: dict[str, tuple[int, ...]] = {}
        for skill_name, priorities in rules.priorities.items():
            by_skill.setdefault(skill_name.upper(), priorities)
        if by_skill:
            pairs = ", ".join(f"{quote(name)}, array({', '.join(map(str, priorities))})" for name, priorities in by_skill.items())
            line_arms.append(f"WHEN {quote(line_name.upper())} THEN "
                             f"get(try_element_at(map({pairs}), upper({ident(skill)})), {band_sql(percentile, rules.bands)})")
    return f"CAST(CASE upper({ident(line)}) {' '.join(line_arms)} END AS INT)"


def matrix_priority(line: str, skill: str, percentile: str, policy: Policy) -> Column:
    """Priority from the line x skill x percentile-band matrix; NULL on a miss."""
    return F.expr(matrix_priority_sql(line, skill, percentile, policy))


def fallback_priority(percentile: str, policy: Policy) -> Column:
    """Percentile-only priority used where the matrix gives none."""
    sql = step_sql(percentile, policy.fallback_edges, policy.fallback_priorities, "low")
    return F.expr(f"CAST({sql} AS INT)")


def cold_start_priority(line: str, skill: str, policy: Policy) -> Column:
    """Skill-only priority of an unscored agent; NULL for pairs outside the rules."""
    line_arms = []
    for line_name, skills in policy.cold_start.items():
        skill_arms = " ".join(f"WHEN {quote(s.upper())} THEN {v}" for s, v in skills.items())
        line_arms.append(f"WHEN {quote(line_name.upper())} THEN CASE upper({ident(skill)}) {skill_arms} END")
    return F.expr(f"CAST(CASE upper({ident(line)}) {' '.join(line_arms)} END AS INT)")


def _covers_sql(line: str, skill: str, table: dict) -> str:
    arms = []
    for line_name, skills in table.items():
        listed = ", ".join(quote(s.upper()) for s in skills)
        arms.append(f"WHEN {quote(line_name.upper())} THEN upper({ident(skill)}) IN ({listed})")
    return f"coalesce(CASE upper({ident(line)}) {' '.join(arms)} END, false)"


def matrix_covers(line: str, skill: str, policy: Policy) -> Column:
    """True when the matrix has rules for this (line, skill) pair, ignoring case."""
    return F.expr(_covers_sql(line, skill, policy.matrix_skills()))


def cold_start_covers(line: str, skill: str, policy: Policy) -> Column:
    """True when a cold-start rule covers this (line, skill) pair, ignoring case."""
    return F.expr(_covers_sql(line, skill, policy.cold_start))


def line_band(line: str, percentile: str, policy: Policy) -> Column:
    """Band 1..4 of a percentile under its line's own edges, 0 when unusable."""
    arms = " ".join(f"WHEN {quote(name.upper())} THEN {band_sql(percentile, rules.bands)} + 1"
                    for name, rules in policy.matrix.items())
    return F.expr(f"CAST(coalesce(CASE upper({ident(line)}) {arms} END, 0) AS INT)")
