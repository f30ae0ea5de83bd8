"""Utilities for the cluster's shared file system: scratch directories and versioned outputs."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VERSION_PATTERN = re.compile(r"version-(\d+)")
_COMPLETION_MARKER = "_COMPLETE"
_CHECKPOINT_LOCK = threading.Lock()


class SharedPath:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists or, for a glob, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def last_name(self) -> str | None:
        """Return the last glob match by name. Unlike ``names``, this fetches only one name."""
        sorted_statuses = self._fs.globStatus(self._path)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small marker file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str) -> None:
        """Atomically create a small marker file, unless it already exists."""
        if self.exists():
            return
        staging_file = SharedPath(
            self.spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.rename(self)

    def rename(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def draft_child(self) -> Iterator["SharedPath"]:
        """Yield a hidden staging subdirectory, deleted on exit unless it was renamed."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        staging_dir._fs.mkdirs(staging_dir._path)
        try:
            yield staging_dir
        finally:
            staging_dir._fs.delete(staging_dir._path, True)


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory, deleted no later than Spark application exit."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def checkpoint_root(spark: SparkSession) -> SharedPath:
    """The shared folder named by ``spark.checkpoint.dir``, with RDD checkpoints switched on.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            local_temp_dir = SharedPath(spark, f"file://{tempfile.gettempdir()}")
            root = str(ScratchFolder(local_temp_dir, "blockwatt"))
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return SharedPath(spark, root)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create a shared temporary directory for the lifetime of the Spark application."""
    return ScratchFolder(checkpoint_root(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    Unlike a cache, the table survives executor loss, and its readers get column pruning and
    accurate size statistics for join planning.
    """
    path = str(create_scratch_folder(df.sparkSession, "table") / "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_output(output_dir: SharedPath, write_fn: Callable[[str], None]) -> None:
    """Replace the output in ``output_dir`` by calling ``write_fn`` with a new version's path.

    Readers switch to the new version once it is complete, so a failed run leaves the previous one
    in use. Cleanup of old versions is left to the storage system's lifecycle rules.
    """
    next_version = max(_versions(output_dir), default=0) + 1
    version_dir = output_dir / f"version-{next_version:06d}"
    write_fn(str(version_dir))
    (version_dir / _COMPLETION_MARKER).write_once("")


def current_output_path(output_dir: SharedPath) -> SharedPath:
    """Return the latest complete version in ``output_dir``, or the path itself if unversioned."""
    versions = _versions(output_dir)
    for version in sorted(versions, reverse=True):
        version_dir = output_dir / versions[version]
        if (version_dir / _COMPLETION_MARKER).exists():
            return version_dir
    if versions or not output_dir.exists():
        raise FileNotFoundError(f"no job has finished writing {output_dir} yet")
    return output_dir


def _versions(output_dir: SharedPath) -> dict[int, str]:
    matches = (_VERSION_PATTERN.fullmatch(name) for name in output_dir.names())
    return {int(match[1]): match[0] for match in matches if match}
