"""Expressions that derive a session's sport category, gear and effort from its fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from paceline.functions.sql import any_of, case_when, literal, is_in
from paceline.functions.text import strip
from paceline.rules import OTHER, CategoryRule, GearRule

# Heart-rate zones from easiest to hardest, and the label for sessions without a heart rate.
ZONES = ("Z1 Herstel", "Z2 Duur", "Z3 Tempo", "Z4 Drempel", "Z5 Max")
UNKNOWN_ZONE = "Onbekend"

# Strings that other tools write for missing values.
_NULL_STRINGS = ("nan", "None")

IMPLIED_KMH = "try_divide(distance_km * 3600, moving_s)"


def has_keyword(text: str, keywords: Sequence[str]) -> str:
    """Check whether the text contains any keyword as a case-insensitive substring."""
    return any_of(
        f"contains(lower({text}), {literal(keyword.lower())})" for keyword in keywords
    )


def category(activity_type: str, name: str, rules: Sequence[CategoryRule]) -> str:
    """Return the category of the first rule that matches the session's type or name."""
    branches = []
    for rule in rules:
        type_matches = has_keyword(activity_type, rule.type_keywords)
        name_matches = has_keyword(name, rule.name_keywords)
        branches.append((any_of([type_matches, name_matches]), literal(rule.category)))
    return case_when(branches, literal(OTHER))


def normalise_gear_name(gear: str, aliases: Mapping[str, str | None]) -> str:
    """Trim the gear name and apply aliases. Missing gear yields null or an empty string."""
    alias_branches = [
        (has_keyword(gear, [keyword]), literal(name))
        for keyword, name in aliases.items()
    ]
    return case_when(
        [(is_in(gear, _NULL_STRINGS), "NULL"), *alias_branches],
        strip(gear, unicode=True),
    )


def gear_by_date(sport: str, started_at: str, rules: Sequence[GearRule]) -> str:
    """Return the gear of the first rule that matches the sport and start time, or null."""

    def build_condition(rule: GearRule) -> str:
        conditions = [is_in(sport, rule.applies_to)]
        if rule.since:
            conditions.append(f"{started_at} >= {literal(rule.since)}")
        if rule.until:
            conditions.append(f"{started_at} < {literal(rule.until)}")
        return " AND ".join(conditions)

    return case_when(
        ((build_condition(rule), literal(rule.gear)) for rule in rules), "string(NULL)"
    )


def heart_rate_zone(heart_rate: str, upper_bounds: Sequence[str]) -> str:
    """Return the first zone whose upper bound exceeds the heart rate; the last is unbounded."""
    unknown_branch = (f"coalesce({heart_rate}, 0) = 0", literal(UNKNOWN_ZONE))
    zone_branches = [
        (f"{heart_rate} < {bound}", literal(zone))
        for zone, bound in zip(ZONES, upper_bounds)
    ]
    return case_when([unknown_branch, *zone_branches], literal(ZONES[-1]))
