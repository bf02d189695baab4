"""Typed settings loaded from TOML, with one class per section and one field per key."""

import tomllib
from dataclasses import dataclass, fields, replace
from typing import Any, get_args, get_origin

from shelfcast.errors import SettingsError
from shelfcast.schemas import BOOSTED, MOVING_AVERAGE

# The weekly sum and the baseline price use fixed window sizes, independent of the configured rolling windows.
SUM_WINDOW_ROWS = 7
PRICE_WINDOW_ROWS = 28


def _require_at_least(section: object, minimum: int, *field_names: str) -> None:
    for name in field_names:
        value = getattr(section, name)
        if value is not None and value < minimum:
            raise SettingsError(f"{name} must be at least {minimum}, not {value}")


@dataclass(frozen=True)
class Paths:
    """Job output directories. Each can be any URI that Spark can write to."""

    interim: str = "data/interim"
    processed: str = "data/processed"
    reports: str = "data/reports"
    models: str = "data/models"

    @classmethod
    def under(cls, root: str) -> "Paths":
        return cls(**{field.name: f"{root}/{field.name}" for field in fields(cls)})


@dataclass(frozen=True)
class RawFiles:
    """Raw export locations. Each is a CSV file or part-file directory with headers, unless it ends in ``.parquet``.

    ``multiline`` allows line breaks inside quoted fields, but limits parallelism to one task per file. The
    ``holdout`` file is optional; set it to an empty string to skip it.
    """

    folder: str = "data/raw"
    calendar: str = "calendar.csv"
    sales: str = "sales_train_validation.csv"
    prices: str = "sell_prices.csv"
    holdout: str = "sales_train_evaluation.csv"
    last_training_day: int = 1913
    multiline: bool = False


@dataclass(frozen=True)
class Inputs:
    """External Parquet tables. Setting one overrides the corresponding upstream stage's output."""

    calendar: str | None = None
    wide_sales: str | None = None
    prices: str | None = None
    daily_sales: str | None = None
    corrections: str | None = None
    forecasts: str | None = None
    stock_book: str | None = None
    stock_counts: str | None = None
    store_orders: str | None = None
    policies: str | None = None


@dataclass(frozen=True)
class Scope:
    """Filters that restrict a pilot run to a subset of the data. An unset field applies no filter."""

    store: str | None = None
    category: str | None = None
    last_days: int | None = None

    def __post_init__(self) -> None:
        _require_at_least(self, 1, "last_days")


@dataclass(frozen=True)
class FeatureSettings:
    """Lag offsets and rolling window sizes, both measured in rows within a series."""

    lags: tuple[int, ...] = (1, 2, 7, 14, 28)
    windows: tuple[int, ...] = (7, 28, 56)

    def __post_init__(self) -> None:
        for name, lengths in (("lags", self.lags), ("windows", self.windows)):
            if not lengths or min(lengths) < 1 or len(set(lengths)) < len(lengths):
                raise SettingsError(
                    f"{name} must be distinct lengths of at least 1, not {list(lengths)}"
                )

    @property
    def warmup_rows(self) -> int:
        return max(self.lags)

    @property
    def reach(self) -> int:
        """The maximum lookback of any feature, in rows."""
        return max(*self.lags, *self.windows, SUM_WINDOW_ROWS, PRICE_WINDOW_ROWS)


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast settings. The last ``horizon_days`` are held out; the preceding ``validation_days`` are evaluated."""

    horizon_days: int = 28
    validation_days: int = 28
    average_days: int = 28
    profile_weeks: int = 4

    def __post_init__(self) -> None:
        _require_at_least(
            self, 1, "horizon_days", "validation_days", "average_days", "profile_weeks"
        )


@dataclass(frozen=True)
class ModelSettings:
    """Gradient-boosted tree settings. If ``enabled`` is false, the model's stage and stored forecast are skipped."""

    enabled: bool = True
    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 5
    min_leaf_rows: int = 50
    row_sample: float = 0.7
    column_sample: float = 0.7
    bins: int = 255
    seed: int = 42

    def __post_init__(self) -> None:
        _require_at_least(self, 0, "seed")
        _require_at_least(self, 1, "trees", "max_depth", "min_leaf_rows")
        _require_at_least(self, 2, "bins")
        for name in ("learning_rate", "row_sample", "column_sample"):
            if not 0 < getattr(self, name) <= 1:
                raise SettingsError(
                    f"{name} must be above 0 and at most 1, not {getattr(self, name)}"
                )


@dataclass(frozen=True)
class QuickModelSettings:
    """Settings for jobs that train a model inline, with fewer trees and a higher learning rate than ``[model]``.

    When training one model per store, up to ``concurrent_fits`` models are fitted concurrently.
    """

    trees: int = 20
    learning_rate: float = 0.15
    concurrent_fits: int = 8

    def __post_init__(self) -> None:
        _require_at_least(self, 1, "concurrent_fits")
        ModelSettings(trees=self.trees, learning_rate=self.learning_rate)


@dataclass(frozen=True)
class TableSettings:
    """Storage settings for the tables that streaming and nightly jobs update.

    A table is compacted once ``max_layers`` updates have accumulated. A stream's log is partitioned by month and
    into ``series_buckets`` buckets, so replaying a series with late data reads only its bucket.
    """

    max_layers: int = 10
    series_buckets: int = 16

    def __post_init__(self) -> None:
        _require_at_least(self, 1, "max_layers", "series_buckets")


@dataclass(frozen=True)
class PolicySettings:
    """Reorder policy settings.

    Demand variability is measured from ``history_days`` before the forecast start. With ``look_ahead``, sales after
    the forecast start are included too; disable it for a point-in-time backtest without data leakage.
    """

    lead_time_days: int = 7
    service_level_z: float = 1.65
    coverage_days: int = 14
    initial_inventory: float | None = None
    history_days: int = 90
    look_ahead: bool = True
    preferred_models: tuple[str, ...] = (BOOSTED, MOVING_AVERAGE)

    def __post_init__(self) -> None:
        _require_at_least(self, 1, "lead_time_days")
        _require_at_least(
            self,
            0,
            "service_level_z",
            "coverage_days",
            "initial_inventory",
            "history_days",
        )


@dataclass(frozen=True)
class NightlySettings:
    """Nightly replanning settings. A replay over stored tables covers their last ``nights`` sales days."""

    nights: int = 3

    def __post_init__(self) -> None:
        _require_at_least(self, 1, "nights")


@dataclass(frozen=True)
class Settings:
    """Top-level settings, with one field per TOML section."""

    paths: Paths = Paths()
    raw: RawFiles = RawFiles()
    inputs: Inputs = Inputs()
    scope: Scope = Scope()
    features: FeatureSettings = FeatureSettings()
    forecast: ForecastSettings = ForecastSettings()
    model: ModelSettings = ModelSettings()
    quick_model: QuickModelSettings = QuickModelSettings()
    policy: PolicySettings = PolicySettings()
    nightly: NightlySettings = NightlySettings()
    tables: TableSettings = TableSettings()

    def without_boosting(self) -> "Settings":
        return replace(self, model=replace(self.model, enabled=False))

    @property
    def quick_fit(self) -> ModelSettings:
        """The ``[model]`` settings with the tree count and learning rate from ``[quick_model]``."""
        return replace(
            self.model,
            trees=self.quick_model.trees,
            learning_rate=self.quick_model.learning_rate,
        )


def load_settings(path: str) -> Settings:
    """Load a TOML settings file. Omitted keys use defaults; unknown keys or wrong types raise ``SettingsError``."""
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read settings from {path}: {error}") from error
    sections = {field.name: field.type for field in fields(Settings)}
    for name, values in config.items():
        if name not in sections or not isinstance(values, dict):
            raise SettingsError(
                f"unknown section [{name}]; the sections are {', '.join(sections)}"
            )
    return Settings(
        **{
            name: _build_section(name, sections[name], values)
            for name, values in config.items()
        }
    )


def _build_section(name: str, section_class: type, values: dict[str, Any]) -> Any:
    field_types = {field.name: field.type for field in fields(section_class)}
    for key, value in values.items():
        if key not in field_types:
            raise SettingsError(
                f"unknown setting {name}.{key}; [{name}] takes {', '.join(field_types)}"
            )
        if not _has_type(value, field_types[key]):
            raise SettingsError(f"{name}.{key} has the wrong type: {value!r}")
    return section_class(
        **{
            key: tuple(value) if isinstance(value, list) else value
            for key, value in values.items()
        }
    )


def _has_type(value: Any, expected_type: Any) -> bool:
    if get_origin(expected_type) is tuple:
        return isinstance(value, list) and all(
            _has_type(item, get_args(expected_type)[0]) for item in value
        )
    allowed_types = get_args(expected_type) or (expected_type,)
    return type(value) in allowed_types or (
        type(value) is int and float in allowed_types
    )
