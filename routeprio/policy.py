"""Routing policy: every label, list, band and rule value the refresh job uses.

The policy is plain data so that other product lines, tiers or bands can be
configured without touching the operators.  ``DEFAULT_POLICY`` holds the values
of the contact-centre deployment this library was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Bands:
    """Four percentile bands over [0, 1], given by three inner edges.

    ``closed`` says which end of each band owns an edge value: ``"low"`` puts an
    edge into the band above it ([0, e1) [e1, e2) [e2, e3) [e3, 1]), ``"high"``
    into the band below it ([0, e1] (e1, e2] (e2, e3] (e3, 1]).
    """

    edges: tuple[float, float, float]
    closed: str

    def __post_init__(self) -> None:
        if self.closed not in ("low", "high"):
            raise ValueError(f"closed must be 'low' or 'high', not {self.closed!r}")
        if list(self.edges) != sorted(self.edges) or not 0 < self.edges[0] <= self.edges[-1] < 1:
            raise ValueError(f"edges must rise inside (0, 1): {self.edges}")


@dataclass(frozen=True)
class LineRules:
    """Matrix rules of one product line: its bands and, per skill, one priority per band."""

    bands: Bands
    priorities: dict[str, tuple[int, int, int, int]]


# Routed units and the product line each one serves.
ROUTED_UNIT_LINES = {
    "telco_france_Fixe": "NonFTTH_Fixe",
    "telco_france_FTTH": "FTTH",
    "telco_france_Mobile": "NonFTTH_Mobile",
}

# Unit-name patterns that are never routed (SQL LIKE syntax; '_' is any one character).
EXCLUDED_UNIT_PATTERNS = ("%telco_france_Care%", "%root_mu%", "%catch-all-mu%", "%Retention%")

# Routing numbers that take mobile calls: eight base numbers and each of them plus 10000.
MOBILE_VDNS = (1028, 1029, 1051, 1052, 1055, 1056, 1059, 1060, 11028, 11029, 11051, 11052, 11055, 11056, 11059, 11060)

# Priority matrix: per line, the percentile bands (low to high) and per skill the
# priority in each band.  0 is the best priority; a higher percentile is better.
MATRIX = {
    "NonFTTH_Fixe": LineRules(
        Bands((0.3, 0.5, 0.8), "low"),
        {"OR_FIXE": (2, 1, 0, 0), "ARGENT_FIXE": (3, 2, 1, 0), "METAL_FIXE": (3, 2, 1, 0)},
    ),
    "NonFTTH_Mobile": LineRules(
        Bands((0.3, 0.5, 0.7), "low"),
        {"OR_MOBILE": (3, 2, 1, 0), "ARGENT_MOBILE": (4, 3, 1, 0), "METAL_MOBILE": (5, 4, 2, 1)},
    ),
    "FTTH": LineRules(
        Bands((0.3, 0.5, 0.7), "high"),
        {
            "TLV_FTTH": (3, 2, 1, 0),
            "OR_FIXE": (3, 2, 1, 0),
            "ARGENT_FIXE": (4, 3, 2, 0),
            "METAL_FIXE": (5, 4, 3, 0),
            "OR_MOBILE": (3, 2, 1, 0),
            "ARGENT_MOBILE": (4, 3, 2, 0),
            "METAL_MOBILE": (5, 4, 3, 0),
        },
    ),
}

# Percentile-only fallback for matrix misses: [0, 0.5) -> 3, [0.5, 0.7) -> 1, [0.7, 1] -> 0.
FALLBACK_EDGES = (0.5, 0.7)
FALLBACK_PRIORITIES = (3, 1, 0)

# Skill-only priorities for agents who have no live score (cold start).
COLD_START = {
    "FTTH": {"TLV_FTTH": 1},
    "NonFTTH_Mobile": {"OR_MOBILE": 1, "ARGENT_MOBILE": 2, "METAL_MOBILE": 3},
    "NonFTTH_Fixe": {"OR_FIXE": 1, "ARGENT_FIXE": 2, "METAL_FIXE": 3},
}


@dataclass(frozen=True)
class Policy:
    """All configurable values of one refresh."""

    unit_lines: dict[str, str] = field(default_factory=lambda: dict(ROUTED_UNIT_LINES))
    excluded_unit_patterns: tuple[str, ...] = EXCLUDED_UNIT_PATTERNS
    mobile_vdns: tuple[int, ...] = MOBILE_VDNS
    fibre_line: str = "FTTH"
    mobile_line: str = "NonFTTH_Mobile"
    fixe_line: str = "NonFTTH_Fixe"
    # Tags marking which donor line an FTTH row without a skill row borrows from.
    mobile_borrow_tag: str = "MobileFTTH"
    fixe_borrow_tag: str = "FixeFTTH"
    matrix: dict[str, LineRules] = field(default_factory=lambda: dict(MATRIX))
    fallback_edges: tuple[float, float] = FALLBACK_EDGES
    fallback_priorities: tuple[int, int, int] = FALLBACK_PRIORITIES
    cold_start: dict[str, dict[str, int]] = field(default_factory=lambda: dict(COLD_START))
    # Unknown-agent detection: staff id prefix, look-back in days, sensor and flag value.
    staff_prefix: str = "4"
    lookback_days: int = 5
    unknown_sensor: str = "TLS"
    unknown_flag: int = 1
    # Stamp of published rows.
    evaluator_instance: str = "default"
    # Placeholder agent ids removed from routed rows after publishing.
    sentinel_agents: tuple[str, ...] = ("-1", "!")

    def unit_of_line(self) -> dict[str, str]:
        return {line: unit for unit, line in self.unit_lines.items()}

    def matrix_skills(self) -> dict[str, tuple[str, ...]]:
        """The skills the matrix ranks on each line."""
        return {line: tuple(rules.priorities) for line, rules in self.matrix.items()}

    def priority_levels(self) -> list[int]:
        """Every priority that some rule gives, best first."""
        given = [*self.fallback_priorities]
        given += [value for rules in self.matrix.values() for values in rules.priorities.values() for value in values]
        given += [value for skills in self.cold_start.values() for value in skills.values()]
        return sorted(set(given))


DEFAULT_POLICY = Policy()

# The date a run looks back from when none is given.
DEFAULT_AS_OF = date(2026, 12, 31)
