"""User-configurable business rules and their defaults. Labels are in Dutch."""

from __future__ import annotations

import calendar
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

RIDE = "Mountainbike"
PADEL = "Padel"
WALK = "Wandelen"
OTHER = "Overig"

# Display order of the categories in reports.
CATEGORIES = (RIDE, PADEL, WALK, OTHER)

KMH_PER_MS = 3.6


@dataclass(frozen=True)
class CategoryRule:
    """Assigns ``category`` to sessions whose type or name contains one of the keywords."""

    category: str
    type_keywords: Sequence[str] = ()
    name_keywords: Sequence[str] = ()


@dataclass(frozen=True)
class GearRule:
    """Assigns ``gear`` to the sports in ``applies_to`` between ``since`` and ``until``.

    ``since`` is inclusive and ``until`` is exclusive; None leaves that side unbounded.
    """

    gear: str
    applies_to: Sequence[str]
    since: datetime | None = None
    until: datetime | None = None


# Keyword rules for the built-in categories. The first matching rule takes precedence.
CATEGORY_RULES = (
    CategoryRule(
        PADEL, ("train", "padel", "tennis", "squash", "work", "fit"), ("train",)
    ),
    CategoryRule(
        RIDE,
        (
            "fiets",
            "rit",
            "mtb",
            "mountainbike",
            "ride",
            "cycle",
            "gravel",
            "velomobiel",
            "e-bike",
        ),
        ("fiets", "rit", "mtb", "mountainbike"),
    ),
    CategoryRule(WALK, ("wandel", "hike", "walk")),
)

# Maps the tracking service's session types to the names used in the log.
TYPE_NAMES = {
    "Ride": "Fietsrit",
    "GravelRide": "Fietsrit",
    "MountainBikeRide": "Fietsrit",
    "E-BikeRide": "Fietsrit",
    "Velomobile": "Fietsrit",
    "VirtualRide": "Virtuele fietsrit",
    "Walk": "Wandelen",
    "Hike": "Wandelen",
    "Run": "Hardlopen",
    "Swim": "Zwemmen",
    "WeightTraining": "Krachttraining",
    "Workout": "Training",
}

SESSION_TYPES = tuple(dict.fromkeys(TYPE_NAMES.values()))
RIDE_TYPES = ("Fietsrit", "Virtuele fietsrit")

# Fallback bikes for fetched rides that fall outside all of the athlete's own gear periods.
DEFAULT_GEAR = (
    GearRule("Proracer", RIDE_TYPES, until=datetime(2025, 5, 9)),
    GearRule("Merida Scultura 5000", RIDE_TYPES, since=datetime(2025, 5, 9)),
)

# Maps keywords in gear names to the display name used in reports; None hides the gear.
GEAR_ALIASES = {"merida": "Trek E-MTB", "proracer": None}

# Gear that reports show for a category, overriding the logged value.
GEAR_OVERRIDES = (GearRule("Trek E-MTB", (RIDE,), since=datetime(2022, 9, 1)),)


@dataclass(frozen=True)
class Rules:
    """All settings that affect results.

    Attributes:
        history_cap: pagination stops after the page on which a fetch reaches this many
            sessions; None fetches all pages.
        detail_budget: maximum successful detail calls per fetch for backfilling calories.
        type_names: mapping of the service's session types; unmapped types are left unchanged.
        default_gear: gear by session type and date, applied when sessions are fetched.
        unknown_month: fallback month for an unrecognized Dutch month name, or None to
            leave the session undated.
        lenient_dates: fallback parsing during loads for dates that match no fixed format: ``off``,
            only six ``common`` formats such as ``2024-03-05 07:30``, or ``any`` parseable date.
        categories: ordered keyword rules; a session that matches none is ``Overig``.
        speed_unit: the unit of stored speeds, or ``auto`` to infer it per athlete.
        gear_aliases: gear renames by case-insensitive keyword; the first match takes precedence.
        gear_overrides: gear by category and date, applied after the aliases.
        first_weekday: the first day of the week, from 0 for Monday to 6 for Sunday.
        zone_bounds: exclusive upper heart-rate bounds of zones 1 to 4.
        lapsed_day_streak: the value reported for a daily streak that has ended: its length
            ``minus_one``, or ``zero``.
    """

    history_cap: int | None = 1500
    detail_budget: int = 80
    type_names: Mapping[str, str] = field(default_factory=TYPE_NAMES.copy)
    default_gear: Sequence[GearRule] = DEFAULT_GEAR
    unknown_month: int | None = 1
    lenient_dates: Literal["off", "common", "any"] = "off"
    categories: Sequence[CategoryRule] = CATEGORY_RULES
    speed_unit: Literal["auto", "kmh", "ms"] = "auto"
    gear_aliases: Mapping[str, str | None] = field(default_factory=GEAR_ALIASES.copy)
    gear_overrides: Sequence[GearRule] = GEAR_OVERRIDES
    first_weekday: int = int(calendar.TUESDAY)
    zone_bounds: Sequence[int] = (135, 152, 168, 180)
    lapsed_day_streak: Literal["minus_one", "zero"] = "minus_one"

    def __post_init__(self) -> None:
        checks = {
            "history_cap": self.history_cap is None or self.history_cap >= 1,
            "detail_budget": self.detail_budget >= 0,
            "unknown_month": self.unknown_month in (None, *range(1, 13)),
            "lenient_dates": self.lenient_dates in ("off", "common", "any"),
            "speed_unit": self.speed_unit in ("auto", "kmh", "ms"),
            "first_weekday": self.first_weekday in range(7),
            "zone_bounds": [type(bound) for bound in self.zone_bounds] == [int] * 4,
            "lapsed_day_streak": self.lapsed_day_streak in ("minus_one", "zero"),
        }
        for name, is_valid in checks.items():
            if not is_valid:
                raise ValueError(f"invalid {name}: {getattr(self, name)!r}")

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object, using defaults for omitted settings."""
        settings = json.loads(text)
        if "categories" in settings:
            settings["categories"] = [
                CategoryRule(**rule) for rule in settings["categories"]
            ]
        for name in settings.keys() & {"default_gear", "gear_overrides"}:
            settings[name] = [_parse_gear_rule(**rule) for rule in settings[name]]
        return cls(**settings)


def _parse_gear_rule(
    gear: str, applies_to: list[str], **bounds: str | None
) -> GearRule:
    parsed_bounds = {
        name: datetime.fromisoformat(value) for name, value in bounds.items() if value
    }
    return GearRule(gear, applies_to, **parsed_bounds)


DEFAULT_RULES = Rules()
