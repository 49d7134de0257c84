"""Configurable business assumptions: unit rates, scoring weights and cascade rules."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from plantloss.schemas import MEASURE_COLUMNS

BREAKDOWN = "Breakdown"
MAINTENANCE = "Maintenance"
SETUP = "Setup"

# Priority levels, least severe first.
PRIORITY_LEVELS = ("Low", "Medium", "High", "Critical")
URGENT_LEVELS = ("High", "Critical")

# Recommended management action for each downtime reason.
RECOMMENDED_ACTIONS = {
    BREAKDOWN: "Schedule preventive maintenance",
    SETUP: "Optimize setup procedure",
    MAINTENANCE: "Review maintenance schedule",
}
DEFAULT_ACTION = "Investigate root cause"


def _require_number(name: str, value: object) -> None:
    if (
        isinstance(value, bool)
        or not isinstance(value, (int, float))
        or not math.isfinite(value)
    ):
        raise ValueError(f"{name} must be a finite number, not {value!r}")


class _NumericValidationMixin:
    """Validates numeric fields on construction, so invalid settings fail fast instead of mid-job."""

    def __post_init__(self) -> None:
        for setting in fields(self):
            if setting.type in ("float", "int"):
                _require_number(setting.name, getattr(self, setting.name))


@dataclass(frozen=True)
class Rates(_NumericValidationMixin):
    """Standard costs per unit. Where reports price the same item differently, each has its own rate."""

    # Budget per planned unit of output.
    planned_material: float = 10.0
    planned_labor: float = 2.0
    planned_energy: float = 1.5
    planned_maintenance: float = 0.5
    planned_transport: float = 0.1
    planned_total: float = 8.0

    # Cost per unit produced, rejected, scrapped or not produced.
    labor: float = 5.0
    rejected_unit: float = 5.0
    scrapped_unit: float = 50.0
    lost_unit: float = 50.0

    # Cost per unit of material used, and per unit of material waste charged to a machine.
    material: float = 10.0
    machine_waste: float = 15.0

    downtime_hour: float = 200.0
    kwh: float = 10.0

    # Energy allowance per unit produced, in kWh.
    kwh_per_unit: float = 0.8


@dataclass(frozen=True)
class Scoring(_NumericValidationMixin):
    """Weights and thresholds that combine four component scores (up to 100 each) into a run's priority."""

    impact_weight: float = 0.4
    frequency_weight: float = 0.2
    trend_weight: float = 0.2
    preventability_weight: float = 0.2

    # Leakage and run count at which the impact and frequency scores reach their maximum.
    full_impact_leakage: float = 5000.0
    full_frequency_runs: float = 50.0

    trend_days: int = 90
    neutral_trend: float = 50.0
    points_per_slope: float = 10.0

    preventable_reasons: tuple[str, ...] = (BREAKDOWN, MAINTENANCE)
    preventable_score: float = 80.0
    unpreventable_score: float = 50.0

    # Bin edges: level i covers scores in (level_edges[i], level_edges[i + 1]].
    level_edges: tuple[float, ...] = (0.0, 40.0, 60.0, 80.0, 100.0)

    def __post_init__(self) -> None:
        super().__post_init__()
        for edge in self.level_edges:
            _require_number("level_edges", edge)
        if len(self.level_edges) != len(PRIORITY_LEVELS) + 1 or list(
            self.level_edges
        ) != sorted(self.level_edges):
            raise ValueError(
                f"level_edges must be {len(PRIORITY_LEVELS) + 1} ascending numbers"
            )
        if (
            min(self.full_impact_leakage, self.full_frequency_runs) <= 0
            or self.trend_days < 0
        ):
            raise ValueError(
                "full marks need a positive leakage and run count, and trend_days cannot be negative"
            )


@dataclass(frozen=True)
class Recovery(_NumericValidationMixin):
    """Fractions of leakage that management action is expected to recover."""

    urgent: float = 0.7
    routine: float = 0.3
    fixed_problem: float = 0.7


@dataclass(frozen=True)
class Improvements(_NumericValidationMixin):
    """Fractional reductions assumed by the what-if scenarios."""

    material_waste: float = 0.1
    downtime: float = 0.15
    rejection: float = 0.4
    overtime: float = 0.2

    # Total savings per unit of downtime cost saved, including indirect effects.
    knock_on_factor: float = 1.3


@dataclass(frozen=True)
class CascadeRule(_NumericValidationMixin):
    """Each unit of ``cause`` produces ``coefficient`` units of ``effect`` on runs where the effect is positive."""

    cause: str
    effect: str
    coefficient: float

    def __post_init__(self) -> None:
        super().__post_init__()
        for column in (self.cause, self.effect):
            if column not in MEASURE_COLUMNS:
                raise ValueError(f"{column!r} is not a measure of a production run")


# Assumed cause-and-effect relationships between production measures.
DEFAULT_RULES = (
    CascadeRule("downtime_hrs", "overtime_hours", 0.3),
    CascadeRule("downtime_hrs", "rejected_units", 0.2),
    CascadeRule("rejected_units", "rework_units", 0.8),
    CascadeRule("rejected_units", "material_waste", 0.4),
    CascadeRule("overtime_hours", "rejected_units", 0.1),
    CascadeRule("downtime_hrs", "maintenance_cost", 0.1),
)

# Cost per unit of each effect.
DEFAULT_UNIT_COSTS = {
    "overtime_hours": 300.0,
    "rejected_units": 50.0,
    "rework_units": 40.0,
    "material_waste": 10.0,
    "maintenance_cost": 1.0,
}


@dataclass(frozen=True)
class CascadeModel(_NumericValidationMixin):
    """Cause-and-effect rules and the unit costs that convert their effects into indirect losses."""

    rules: tuple[CascadeRule, ...] = DEFAULT_RULES
    unit_costs: Mapping[str, float] = field(default_factory=DEFAULT_UNIT_COSTS.copy)
    other_unit_cost: float = 100.0

    def __post_init__(self) -> None:
        super().__post_init__()
        for effect, cost in self.unit_costs.items():
            _require_number(f"unit cost of {effect}", cost)

    def unit_cost(self, effect: str) -> float:
        return self.unit_costs.get(effect, self.other_unit_cost)


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration that groups all settings sections."""

    rates: Rates = Rates()
    scoring: Scoring = Scoring()
    recovery: Recovery = Recovery()
    improvements: Improvements = Improvements()
    cascade: CascadeModel = field(default_factory=CascadeModel)

    @classmethod
    def from_mapping(cls, sections: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Build settings from parsed JSON, using defaults for omitted values."""
        unknown_sections = sorted(
            set(sections) - {section.name for section in fields(cls)}
        )
        if unknown_sections:
            raise ValueError(
                f"unknown settings sections: {', '.join(unknown_sections)}"
            )
        cascade_config = dict(sections.get("cascade", {}))
        if "rules" in cascade_config:
            cascade_config["rules"] = tuple(
                CascadeRule(**rule) for rule in cascade_config["rules"]
            )
        cascade_config["unit_costs"] = {
            **DEFAULT_UNIT_COSTS,
            **cascade_config.get("unit_costs", {}),
        }
        return cls(
            rates=Rates(**sections.get("rates", {})),
            scoring=Scoring(**sections.get("scoring", {})),
            recovery=Recovery(**sections.get("recovery", {})),
            improvements=Improvements(**sections.get("improvements", {})),
            cascade=CascadeModel(**cascade_config),
        )
