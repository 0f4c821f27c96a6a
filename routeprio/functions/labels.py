"""Column expressions for labels, ids, routing numbers and time windows.

Unit, line, skill and sensor labels arrive with mixed case, so they are compared
through ``upper``; spaces and accents stay significant.  Agent ids are compared
exactly, as strings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeprio.policy import Policy


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: str | Column) -> Column:
    """The label folded to upper case for case-insensitive comparison."""
    return F.upper(col(c))


def label_eq(c: str | Column, value: str) -> Column:
    """Case-insensitive equality with a literal label; NULL stays NULL."""
    return folded(c) == F.lit(value.upper())


def label_in(c: str | Column, values) -> Column:
    return folded(c).isin([v.upper() for v in values])


def recode(c: str | Column, mapping: dict[str, str]) -> Column:
    """Map labels (ignoring case) to new values; unlisted labels give NULL."""
    out = None
    for key, value in mapping.items():
        cond = label_eq(c, key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def line_of_unit(unit_name: str | Column, policy: Policy) -> Column:
    """Product line of a routing unit name, NULL for units that are not routed."""
    return recode(unit_name, policy.unit_lines)


def unit_of_line(line: str | Column, policy: Policy) -> Column:
    """Routed unit name of a product line, NULL for unknown lines."""
    return recode(line, policy.unit_of_line())


def is_routed_unit(unit_name: str | Column, policy: Policy) -> Column:
    """True for the routed unit names, ignoring case, that match no excluded pattern."""
    cond = label_in(unit_name, policy.unit_lines)
    for pattern in policy.excluded_unit_patterns:
        cond = cond & ~col(unit_name).ilike(pattern)
    return cond


def is_mobile_vdn(vdn: str | Column, policy: Policy) -> Column:
    return col(vdn).isin(list(policy.mobile_vdns))


def is_staff(agent_id: str | Column, policy: Policy) -> Column:
    return col(agent_id).startswith(policy.staff_prefix)


def is_sentinel(agent_id: str | Column, policy: Policy) -> Column:
    return col(agent_id).isin(list(policy.sentinel_agents))


def lookback_cutoff(as_of: date | str | Column, days: int) -> Column:
    """Midnight ``days`` days before ``as_of`` as a TIMESTAMP_NTZ.

    The look-back is "after this midnight", with no upper bound.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.date_add(as_of_col, -days).cast("timestamp_ntz")


def last_lookback_day(time: str | Column, days: int) -> Column:
    """The last run date whose look-back of ``days`` days still covers ``time``."""
    day = col(time).cast("date")
    return F.date_add(day, F.when(col(time) == day.cast("timestamp_ntz"), days - 1).otherwise(days))


def is_unknown_call(policy: Policy) -> Column:
    """A call on the unknown-agent sensor (ignoring case, no trimming) flagged unknown."""
    return label_eq("sensor_key", policy.unknown_sensor) & (F.col("unknown_agent") == policy.unknown_flag)
