"""Resolve the locations of a deployment's inputs, feeds, tables, checkpoints and logs."""

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from blockwatt.config import Config, ConfigError, InputPaths
from blockwatt.sources.datasets import resolve_table_path, read_input
from blockwatt.sources.feeds import KAFKA_SEQ, Feed, FileFeed, KafkaFeed
from blockwatt.sources.messages import FeedSpec
from blockwatt.sources.storage import SharedPath, create_scratch_folder
from blockwatt.sources.tables import (
    HUDI_SESSION_SETTINGS,
    HudiTable,
    KeyedTable,
    ParquetTable,
    TableSpec,
)


def spark_settings(config: Config) -> dict[str, object]:
    """Return the table format's session settings, overridden by the ``spark`` config section."""
    return {
        **(HUDI_SESSION_SETTINGS if config.tables.format == "hudi" else {}),
        **config.spark,
    }


@dataclass(frozen=True)
class Workspace:
    """The Spark session and configuration that a job uses to locate its data."""

    spark: SparkSession
    config: Config

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """Create a workspace that reads the tables in ``data_dir`` and writes to scratch space."""
        paths = {
            table.name: resolve_table_path(spark, data_dir, table.name)
            for table in fields(InputPaths)
        }
        return cls(
            spark,
            Config(str(create_scratch_folder(spark, "workspace")), InputPaths(**paths)),
        )

    def with_settings(self, section: str, **overrides: object) -> "Workspace":
        """Return a copy of the workspace with ``overrides`` applied to one config section."""
        updated_section = replace(getattr(self.config, section), **overrides)
        return replace(self, config=replace(self.config, **{section: updated_section}))

    def path(self, *parts: str) -> SharedPath:
        """Return a path under the output directory."""
        return SharedPath(
            self.spark, "/".join([self.config.output.rstrip("/"), *parts])
        )

    def has_input(self, name: str) -> bool:
        """Return whether an input is configured and exists."""
        path = getattr(self.config.inputs, name)
        return path is not None and SharedPath(self.spark, path).exists()

    def input(self, name: str) -> DataFrame:
        """Read a configured input table."""
        path = getattr(self.config.inputs, name)
        if path is None:
            raise ConfigError(f"this job needs the setting inputs.{name}")
        return read_input(self.spark, path, name)

    def model_folder(self) -> SharedPath:
        """Return the model directory, written by training and read by inference."""
        return SharedPath(self.spark, self.config.model.path or self.path("model"))

    def feed(self, spec: FeedSpec) -> Feed:
        """Return a feed on the configured transport."""
        settings = self.config.feeds
        if settings.transport == "kafka":
            topic = settings.topics.get(spec.name, spec.name)
            return KafkaFeed(self.spark, settings.bootstrap_servers, topic)
        return FileFeed(
            self.path("feeds", spec.name), settings.segment_files.get(spec.name)
        )

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return a bronze, silver or gold table in the configured format."""
        settings = self.config.tables
        if settings.format == "parquet":
            return self.parquet_table(spec)
        return HudiTable(
            self.for_transport(spec),
            self.path("tables", spec.name),
            settings.compaction_commits,
            settings.retained_commits,
            settings.max_file_megabytes,
            settings.options,
        )

    def parquet_table(self, spec: TableSpec) -> ParquetTable:
        """Return a keyed Parquet table, regardless of the configured format."""
        return ParquetTable(self.for_transport(spec), self.path("tables", spec.name))

    def for_transport(self, spec: TableSpec) -> TableSpec:
        """Return ``spec`` with the ``seq`` column type that the configured transport requires."""
        return (
            replace(spec, seq_type=KAFKA_SEQ)
            if self.config.feeds.transport == "kafka"
            else spec
        )
