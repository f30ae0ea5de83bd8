"""Settings shared by all jobs, read from one TOML file. ``conf/example.toml`` explains each."""

import tomllib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path

from blockwatt.operators.features import OUTLIER_DAILY_ENERGY
from blockwatt.operators.publishing import FEED_PARTITIONS, TICK_SIZE
from blockwatt.operators.reports import RECENT_PREDICTIONS, RETENTION_DAYS
from blockwatt.schemas import BUILDING_BLOCK_KEY
from blockwatt.sources.messages import FEEDS

TRAINING_PARTITIONS = 4

_RATE_LIMIT_FIELDS = (
    "max_segments_per_trigger",
    "max_offsets_per_trigger",
    "min_partitions",
)


class ConfigError(ValueError):
    """A setting is unknown, missing or out of range."""


@dataclass(frozen=True)
class InputPaths:
    """Input table paths, read as Parquet if they end in ``.parquet``, else as CSV with a header."""

    meters: str | None = None
    buildings: str | None = None
    weather: str | None = None
    live_buildings: str | None = None
    live_meters: str | None = None


@dataclass(frozen=True)
class FeedSettings:
    """Transport and partitioning settings for the message feeds between jobs."""

    transport: str = "files"
    bootstrap_servers: str | None = None
    topics: Mapping[str, str] = field(default_factory=dict)
    routing: str = "key"
    partitions: int = FEED_PARTITIONS
    segment_files: Mapping[str, int] = field(default_factory=dict)
    backfill_segment_messages: int = 100_000_000
    tick_size: int = TICK_SIZE

    def __post_init__(self):
        _require_choice(self, "transport", "files", "kafka")
        _require_choice(self, "routing", "key", "site_number")
        _require_positive(self, "partitions", "backfill_segment_messages", "tick_size")
        if self.transport == "kafka" and not self.bootstrap_servers:
            raise ConfigError("the kafka transport needs bootstrap_servers")
        _require_known_keys(
            [*self.topics, *self.segment_files], [feed.name for feed in FEEDS]
        )
        if not all(
            isinstance(count, int) and count > 0
            for count in self.segment_files.values()
        ):
            raise ConfigError("segment_files must be whole numbers of at least 1")


@dataclass(frozen=True)
class StreamSettings:
    """Starting offsets, rate limits and state retention for streaming queries."""

    start: str = "earliest"
    trigger_interval: str | None = None
    max_segments_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    state_partitions: int | None = None
    horizon_hours: int | None = None
    ledger_buckets: int = 16
    corrections: str = "ignore"
    late_forecasts: str = "count"

    def __post_init__(self):
        _require_choice(self, "start", "earliest", "latest")
        _require_choice(self, "corrections", "ignore", "apply")
        _require_choice(self, "late_forecasts", "count", "drop")
        _require_positive(self, *_RATE_LIMIT_FIELDS)
        _require_positive(self, "state_partitions", "horizon_hours", "ledger_buckets")


@dataclass(frozen=True)
class TableSettings:
    """Sink settings and rate limits for the bronze, silver and gold tables."""

    enabled: bool = True
    format: str = "parquet"
    start: str = "earliest"
    trigger_interval: str | None = None
    max_segments_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    compaction_commits: int = 10
    retained_commits: int = 10
    max_file_megabytes: int = 128
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        _require_choice(self, "enabled", True, False)
        _require_choice(self, "format", "parquet", "hudi")
        _require_choice(self, "start", "earliest", "latest")
        _require_positive(self, *_RATE_LIMIT_FIELDS)
        _require_positive(
            self, "compaction_commits", "retained_commits", "max_file_megabytes"
        )

    def pace(self, defaults: StreamSettings) -> StreamSettings:
        """Return the sink's stream settings, falling back to ``defaults`` for unset values."""
        overrides = {
            name: getattr(self, name)
            for name in ("start", "trigger_interval", *_RATE_LIMIT_FIELDS)
        }
        return replace(
            defaults, **{name: value for name, value in overrides.items() if value}
        )


@dataclass(frozen=True)
class ModelSettings:
    """Settings for training data selection and model serving."""

    serve: str = "trained"
    path: str | None = None
    outlier_threshold: float = OUTLIER_DAILY_ENERGY
    excluded_buildings: Sequence[str] | None = None
    train_fraction: float = 0.8
    sample_fraction: float = 1.0
    training_partitions: int = TRAINING_PARTITIONS

    def __post_init__(self):
        _require_positive(self, "training_partitions")
        _require_choice(self, "serve", "trained", "formula")
        if not (0 < self.train_fraction < 1 and 0 < self.sample_fraction <= 1):
            raise ConfigError(
                "train_fraction must lie in (0, 1) and sample_fraction in (0, 1]"
            )
        if not all(
            isinstance(building_id, str)
            for building_id in self.excluded_buildings or ()
        ):
            raise ConfigError("excluded_buildings are ids and must be quoted")


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter grid and cross-validation settings for the boosted-tree model."""

    rounds: Sequence[int] = (100, 200)
    max_depth: Sequence[int] = (4, 6, 8)
    step_size: Sequence[float] = (0.05, 0.1)
    max_bins: Sequence[int] = (64, 128)
    folds: int = 3
    fold_keys: Sequence[str] = BUILDING_BLOCK_KEY

    def __post_init__(self):
        if self.folds < 2:
            raise ConfigError(f"folds must be at least 2, got {self.folds}")
        if not (self.rounds and self.max_depth and self.step_size and self.max_bins):
            raise ConfigError("every searched setting needs at least one value")
        if min(*self.rounds, *self.max_depth) < 1 or min(self.max_bins) < 2:
            raise ConfigError(
                "rounds and max_depth must be at least 1, and max_bins at least 2"
            )


@dataclass(frozen=True)
class ReportSettings:
    """Report retention limits and the site and building to chart."""

    retention_days: int = RETENTION_DAYS
    max_predictions: int = RECENT_PREDICTIONS
    site_id: str | None = None
    building_id: str | None = None

    def __post_init__(self):
        _require_positive(self, "retention_days", "max_predictions")


@dataclass(frozen=True)
class Config:
    """Top-level configuration. All jobs write under the shared ``output`` directory."""

    output: str
    inputs: InputPaths = field(default_factory=InputPaths)
    feeds: FeedSettings = field(default_factory=FeedSettings)
    streaming: StreamSettings = field(default_factory=StreamSettings)
    tables: TableSettings = field(default_factory=TableSettings)
    model: ModelSettings = field(default_factory=ModelSettings)
    search: SearchSettings = field(default_factory=SearchSettings)
    reports: ReportSettings = field(default_factory=ReportSettings)
    spark: Mapping[str, object] = field(default_factory=dict)
    reuse_features: bool = False


def load_config(path: str | Path) -> Config:
    """Load and validate a TOML configuration file."""
    values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if "output" not in values:
        raise ConfigError("the setting 'output' is required")
    return _build_section(Config, values)


def _build_section(section_cls: type, values: Mapping[str, object]):
    field_types = {setting.name: setting.type for setting in fields(section_cls)}
    _require_known_keys(values, field_types)
    return section_cls(
        **{
            name: (
                _build_section(field_types[name], value)
                if is_dataclass(field_types[name])
                else value
            )
            for name, value in values.items()
        }
    )


def _require_known_keys(keys: Collection[str], known_keys: Collection[str]) -> None:
    if unknown_keys := sorted(set(keys) - set(known_keys)):
        raise ConfigError(
            f"unknown settings {unknown_keys}; known here are {sorted(known_keys)}"
        )


def _require_choice(section: object, name: str, *choices: object) -> None:
    value = getattr(section, name)
    if value not in choices:
        raise ConfigError(f"{name} must be one of {list(choices)}, got {value!r}")


def _require_positive(section: object, *names: str) -> None:
    for name in names:
        value = getattr(section, name)
        if value is not None and (not isinstance(value, int) or value < 1):
            raise ConfigError(
                f"{name} must be a whole number of at least 1, got {value!r}"
            )
