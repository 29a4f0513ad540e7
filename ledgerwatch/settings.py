"""Rule thresholds, stream triggers and resource names, with production defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, TypeVar

T = TypeVar("T")


@dataclass(frozen=True)
class Limits:
    """Fraud rule thresholds. A rule fires only when a value is strictly above its threshold.

    The pattern rule flags amounts more than ``deviations`` standard deviations from the mean of up to
    ``history`` prior amounts, and requires at least ``min_history`` of them. An event time more than
    ``clock_ahead_seconds`` ahead of the arrival time does not cause streams to evict state for old days.
    """

    amount: float = 100_000_000
    daily_count: int = 100
    daily_total: float = 100_000_000
    ten_minute_count: int = 10
    history: int = 20
    min_history: int = 10
    deviations: float = 3.0
    clock_ahead_seconds: float = 3600

    def __post_init__(self) -> None:
        for limit in fields(self):
            if not isinstance(getattr(self, limit.name), int | float):
                raise ValueError(f"{limit.name} must be a number")
        if not 2 <= self.min_history <= self.history:
            raise ValueError("min_history must be at least 2 and at most history")


@dataclass(frozen=True)
class TriggerConfig:
    """A stream's trigger interval and maximum messages per micro-batch (0 means unlimited).

    Without an interval, the stream processes all available data and then stops.
    """

    interval_seconds: float | None = None
    max_messages: int = 0

    def __post_init__(self) -> None:
        if (self.interval_seconds or 0) < 0 or self.max_messages < 0:
            raise ValueError("interval_seconds and max_messages must not be negative")

    @property
    def is_live(self) -> bool:
        return self.interval_seconds is not None


@dataclass(frozen=True)
class Paces:
    """Trigger configuration for each core stream, plus one shared by the optional ``monitors``."""

    load: TriggerConfig = TriggerConfig(30)
    archive: TriggerConfig = TriggerConfig(30, 5000)
    split: TriggerConfig = TriggerConfig(30, 5000)
    quarantine: TriggerConfig = TriggerConfig(30)
    amount_rule: TriggerConfig = TriggerConfig(20)
    count_rule: TriggerConfig = TriggerConfig(60)
    monitors: TriggerConfig = TriggerConfig(60)

    @classmethod
    def uniform(cls, trigger: TriggerConfig) -> "Paces":
        """Create a configuration that uses the same ``trigger`` for every stream."""
        return cls(**{stream.name: trigger for stream in fields(cls)})

    def draining(self) -> "Paces":
        """Return a copy that uses available-now triggers with the same batch size limits."""
        return Paces(
            **{
                name: TriggerConfig(None, trigger.max_messages)
                for name, trigger in vars(self).items()
            }
        )


@dataclass(frozen=True)
class ResourceNames:
    """Topic and table names used by producers and consumers.

    If set, ``alert_view`` names a view of the current alerts in the catalog or alert database.
    """

    raw_topic: str = "bank-transactions"
    clean_topic: str = "bank_transaction_clean"
    invalid_topic: str = "bank_transaction_invalid"
    unique_topic: str = "bank_transaction_unique"
    archive_table: str = "transaction_raw"
    quarantine_table: str = "bank_transaction_invalid"
    alert_table: str = "fraud_alerts"
    alert_view: str = ""


@dataclass(frozen=True)
class Settings:
    """Configuration for a deployment, excluding its root folder.

    ``kafka`` and ``alert_database`` hold options for Spark's Kafka and JDBC connectors. When they
    are empty, topics and alerts are stored in folders. ``records_health`` enables a table of
    per-batch metrics.

    Without ``lateness_days``, late messages are never dropped, which suits replaying out-of-order
    history, but streaming state grows without bound. When it is set, older state is evicted.
    This choice is part of a stream's state, so it must be made before the first run.
    """

    limits: Limits = Limits()
    paces: Paces = Paces()
    names: ResourceNames = ResourceNames()
    partition_by_hour: bool = True
    lateness_days: float | None = None
    records_health: bool = False
    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)
    alert_database: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        days = self.lateness_days
        if days is not None and not (isinstance(days, int | float) and days > 0):
            raise ValueError("lateness_days must be a positive number")


def apply_overrides(settings: T, overrides: Mapping[str, Any]) -> T:
    """Copy ``settings`` with nested ``overrides`` (e.g. parsed TOML) applied, rejecting unknown keys."""
    current_values = {
        setting.name: getattr(settings, setting.name) for setting in fields(settings)
    }
    updates = {}
    for name, value in overrides.items():
        if name not in current_values:
            raise ValueError(
                f"unknown setting {name}; choose from {', '.join(current_values)}"
            )
        is_section = is_dataclass(current_values[name]) or isinstance(
            current_values[name], Mapping
        )
        if is_section != isinstance(value, Mapping):
            raise ValueError(
                f"setting {name} must be {'a section' if is_section else 'a single value'}"
            )
        if is_dataclass(current_values[name]):
            value = apply_overrides(current_values[name], value)
        elif is_section:
            value = {**current_values[name], **_flatten_options(value)}
        updates[name] = value
    return replace(settings, **updates)


def _flatten_options(options: Mapping[str, Any], prefix: str = "") -> dict[str, Any]:
    """Flatten connector options back into dotted keys, which TOML parses as nested tables."""
    flat = {}
    for name, value in options.items():
        flat |= (
            _flatten_options(value, f"{prefix}{name}.")
            if isinstance(value, Mapping)
            else {prefix + name: value}
        )
    return flat


DEFAULT_LIMITS = Limits()
DEFAULT_SETTINGS = Settings()
LIVE_TRIGGERS = Paces()
AVAILABLE_NOW = TriggerConfig()
ALL_AVAILABLE_NOW = Paces.uniform(AVAILABLE_NOW)
