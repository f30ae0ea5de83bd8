"""Read and write CSV files with headers and explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blockwatt.functions.parsing import TIMESTAMP_WRITE_OPTIONS, parse_as
from blockwatt.schemas import STRING, struct
from blockwatt.sources.storage import SharedPath, current_output_path, replace_output

# RFC 4180: quotes are escaped by doubling them, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read a CSV file or folder with headers, mapping fields to ``schema`` by position.

    Empty, missing or unparseable fields become null without dropping the row. Extra fields
    and blank lines are ignored.
    """
    string_schema = struct(**dict.fromkeys(schema.names, STRING))
    raw_df = spark.read.options(**_CSV_OPTIONS, **options).csv(
        str(path), string_schema, mode="PERMISSIVE"
    )
    return raw_df.select(
        *(
            parse_as(col(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def write_export(df: DataFrame, folder: SharedPath) -> None:
    """Write ``df`` as CSV files with headers, replacing any existing export in ``folder``."""
    writer = df.write.options(
        **_CSV_OPTIONS, **TIMESTAMP_WRITE_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    replace_output(folder, writer.csv)


def read_export(folder: SharedPath, schema: StructType) -> DataFrame:
    """Read an export losslessly, preserving embedded newlines and keeping ``""`` distinct from null."""
    path = str(current_output_path(folder))
    return read_csv(folder.spark, path, schema, multiLine=True, nullValue="\0")


def restore_csv_files(
    lines: DataFrame, dataset: str, schema: StructType, folder: str
) -> None:
    """Restore one dataset's CSV files from an archive that stores one row per line.

    Each task writes its own file with a header, which avoids a shuffle and splits a very large
    source file across many output files.
    """
    data_lines = lines.filter((col("dataset") == dataset) & (col("line_no") != 1))
    verbatim_options = {
        **_CSV_OPTIONS,
        "sep": "\x1f",
        "quote": "",
        "escapeQuotes": False,
        "emptyValue": "",
    }
    header = ",".join(schema.names)
    data_lines.select(col("line_text").alias(header)).write.options(
        **verbatim_options
    ).csv(str(folder))
