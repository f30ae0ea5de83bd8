"""Load named input tables from Parquet or CSV, and save and read result tables."""

from pyspark.sql import DataFrame, SparkSession

from blockwatt import schemas
from blockwatt.sources.csv_files import read_csv
from blockwatt.sources.messages import FeedSpec
from blockwatt.sources.storage import SharedPath, current_output_path, replace_output

SCHEMAS = {
    "meters": schemas.METERS,
    "buildings": schemas.BUILDINGS,
    "weather": schemas.WEATHER,
    "live_meters": schemas.METERS,
    "live_buildings": schemas.LIVE_BUILDINGS,
    "csv_lines": schemas.CSV_LINES,
    "weather_feed": schemas.MESSAGE,
    "weather_block_feed": schemas.MESSAGE,
    "prediction_feed": schemas.MESSAGE,
    "building_block_feed": schemas.MESSAGE,
    "site_daily_feed": schemas.MESSAGE,
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``: ``NAME.csv`` if it exists, else ``NAME.parquet``."""
    csv_path = SharedPath(spark, f"{data_dir}/{name}.csv")
    return str(csv_path) if csv_path.exists() else f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table with its declared schema: Parquet for ``.parquet`` paths, else CSV with a header.

    CSV rows with a null site or building ID cannot be attributed to an entity and are dropped.
    """
    schema = SCHEMAS[name]
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    id_columns = [
        column for column in ("site_id", "building_id") if column in schema.names
    ]
    return read_csv(spark, path, schema).dropna(subset=id_columns)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_input(spark, resolve_table_path(spark, data_dir, name), name)


def load_messages(spark: SparkSession, data_dir: str, feed: FeedSpec) -> DataFrame:
    """Read a feed's archived message log."""
    return load(spark, data_dir, feed.archive)


def table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return SharedPath(spark, resolve_table_path(spark, data_dir, name)).size()


def save_table(df: DataFrame, folder: SharedPath) -> DataFrame:
    """Save ``df`` as Parquet, replacing any existing table in ``folder``, and read it back."""
    replace_output(folder, df.write.parquet)
    return read_table(folder)


def read_table(folder: SharedPath) -> DataFrame:
    """Read the latest table saved in ``folder``."""
    return folder.spark.read.parquet(str(current_output_path(folder)))
