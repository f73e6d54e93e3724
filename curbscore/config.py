"""Demand model parameters and the as-of time of a run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any
from zoneinfo import ZoneInfo

# Weight of each city signal, in the order the weighted sum adds them.
DEFAULT_WEIGHTS = {
    "city": 0.20,
    "transport": 0.20,
    "poi": 0.15,
    "revenue": 0.15,
    "weather": 0.10,
    "safety": 0.10,
}
SIGNALS = tuple(DEFAULT_WEIGHTS)

# Relative demand for local hours 0 to 23, peaking at commute and meal times.
DEFAULT_HOUR_VALUES = (
    0,
    0,
    0,
    0,
    0,
    0,
    2,
    4,
    6,
    10,
    6,
    6,
    10,
    10,
    10,
    4,
    4,
    6,
    8,
    10,
    10,
    10,
    2,
    2,
)


@dataclass(frozen=True)
class ScoreBands:
    """Ordered ``(operator, threshold, score)`` bands; the first matching band sets the score."""

    bands: tuple[tuple[str, float, int], ...]
    otherwise: int


# Comfort scores by temperature in degrees Celsius, and by millimetres of rain in the last hour.
TEMPERATURE_BANDS = ScoreBands((("<", 20, 25), ("<=", 30, 50)), otherwise=10)
RAIN_BANDS = ScoreBands(
    (("==", 0, 50), ("<=", 2, 40), ("<=", 5, 25), ("<=", 10, 10)), otherwise=0
)


@dataclass(frozen=True)
class DemandModel:
    """Parameters of the demand model.

    Attributes:
        population_picks: Number of leading rows of the population list used as candidates.
        tourism_picks: Number of most-visited rows placed at the top of the shortlist.
        shortlist_size: Maximum number of cities in a shortlist.
        population_unit: People per unit of ``population_L`` (one lakh).
        default_population: Default ``population_L`` for a city with no population.
        default_tourists: Default ``tourists_count_cr`` for a city with no visitor count.
        hour_values: Relative demand for hours 0 to 23; ``None`` leaves an hour unscored.
        weights: Weight of each signal in ``SIGNALS``. Used as given, never normalised.
        decimals: Number of decimal places in published scores.
    """

    population_picks: int = 15
    tourism_picks: int = 5
    shortlist_size: int = 10
    population_unit: int = 100_000
    default_population: int = 15
    default_tourists: float = 1.0
    passengers_per_flight: int = 200
    passengers_per_train: int = 1500
    temperature_marks: ScoreBands = TEMPERATURE_BANDS
    rain_marks: ScoreBands = RAIN_BANDS
    hour_values: tuple[float | None, ...] = DEFAULT_HOUR_VALUES
    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    time_weight: float = 0.10
    decimals: int = 2

    def __post_init__(self) -> None:
        if set(self.weights) != set(SIGNALS):
            raise ValueError(
                f"weights must name exactly these signals: {', '.join(SIGNALS)}"
            )
        if len(self.hour_values) != 24:
            raise ValueError("hour_values must have one entry for each of the 24 hours")
        if min(self.population_picks, self.tourism_picks, self.shortlist_size) < 0:
            raise ValueError("list sizes cannot be negative")
        if self.population_unit < 1:
            raise ValueError("population_unit must be at least 1")

    def to_dict(self) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, params: Mapping[str, Any]) -> DemandModel:
        """Build a model from ``to_dict`` output; omitted parameters keep their defaults."""
        params = dict(params)
        for name in params.keys() & {"temperature_marks", "rain_marks"}:
            band_config = params[name]
            params[name] = ScoreBands(
                tuple(map(tuple, band_config["bands"])), band_config["otherwise"]
            )
        if "hour_values" in params:
            params["hour_values"] = tuple(params["hour_values"])
        return cls(**params)


@dataclass(frozen=True)
class Clock:
    """The as-of time to score and the time zone used for the local hour of day.

    A naive ``as_of`` is treated as UTC; a timezone-aware one is converted to UTC. A job that is
    given no clock uses the current time in UTC.
    """

    as_of: datetime
    zone: str = "UTC"

    def __post_init__(self) -> None:
        # Fail fast on an unknown time zone, before the run writes any output.
        ZoneInfo(self.zone)
        if self.as_of.tzinfo is not None:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(UTC).replace(tzinfo=None)
            )

    @classmethod
    def now(cls, zone: str = "UTC") -> Clock:
        """Capture the current time once, so that every stage of a run sees the same hour."""
        return cls(datetime.now(UTC), zone)

    @property
    def hour(self) -> int:
        """The local hour of day, 0 to 23."""
        return self.as_of.replace(tzinfo=UTC).astimezone(ZoneInfo(self.zone)).hour


DEFAULT_MODEL = DemandModel()
