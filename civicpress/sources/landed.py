"""Helpers for reading landed files and accepting or rejecting them at the file level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from civicpress.operators.columns import ParseResult
from civicpress.storage import Location, checkpointed

# A DataFrame with a ``file_id`` and the file contents in ``body``, or a directory of files.
Files = DataFrame | Location
# SQL expression for the modification time of a row's source file, as a TIMESTAMP_NTZ in UTC.
FILE_TIME = """TIMESTAMP_NTZ '1970-01-01'
    + unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND"""


def read_file_bodies(files: Files) -> DataFrame:
    """Return one row per file. Files read from a directory use their path as ``file_id``."""
    if isinstance(files, DataFrame):
        return files
    return files.spark.read.text(files.path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_id", f"{FILE_TIME} AS landed_at", "value AS body"
    )


def get_metadata_columns(files_df: DataFrame) -> list[str]:
    """Return the names of the file metadata columns, which readers copy to every record."""
    return [name for name in files_df.columns if name != "body"]


def split_valid_files(
    parsed_df: DataFrame, files_df: DataFrame, is_valid: str
) -> ParseResult:
    """Split into valid files (with ``records``, without ``body``) and unmodified rejected files.

    The parsed data is checkpointed so that reading both outputs does not parse the files twice.
    """
    flagged_df = parsed_df.withColumn("_good", expr(is_valid)).withColumns(
        {
            "body": expr("if(_good, NULL, body)"),
            "records": expr("if(_good, records, NULL)"),
        }
    )
    checkpointed_df = checkpointed(flagged_df)
    return ParseResult(
        checkpointed_df.filter("_good").drop("_good", "body"),
        checkpointed_df.filter("NOT _good").select(files_df.columns),
    )
