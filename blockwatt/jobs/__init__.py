"""Job registry. Each job takes a ``Workspace`` and can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blockwatt.jobs import history, maintenance, reporting
from blockwatt.workspace import Workspace

JOBS: dict[str, Callable[[Workspace], DataFrame | None]] = {
    "export-weather": history.export_weather,
    "publish-weather": history.publish_weather,
    "build-features": history.build_features,
    "profile-features": history.profile_features,
    "snapshot-tables": maintenance.snapshot_tables,
    "restate-tables": maintenance.restate_tables,
    "build-report": reporting.build_report,
}
