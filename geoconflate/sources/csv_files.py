"""Lossless CSV reading and writing: null is an unquoted empty field and the empty string is a quoted one."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from geoconflate.sources.csv_splits import read_in_splits
from geoconflate.sources.downloads import is_supported_location
from geoconflate.storage import files

# Limit file size, since most readers cannot split a file with quoted line breaks across tasks.
ROWS_PER_FILE = 1_000_000

MIN_SPLIT_BYTES = 4 * 1024**2

# Splitting requires a second pass, so only do it when a file exceeds this multiple of the split size.
_MAX_UNSPLIT_SIZE_RATIO = 3
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst|zstd)$"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV files with headers, escaping quotes by doubling them and preserving whitespace."""
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, mapping columns by position and skipping headers. A malformed record fails the job.

    If any file is much larger than the split size, the files are read in parallel by byte range.
    This requires uncompressed files on a file system that PyArrow supports.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "length")
    total_bytes = files.get_input_bytes(files_df)
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism + 1, MIN_SPLIT_BYTES
    )
    split_bytes = min(bytes_per_core, spark._jconf.filesMaxPartitionBytes())
    if total_bytes > _MAX_UNSPLIT_SIZE_RATIO * split_bytes:
        agg_exprs = (
            "max(length)",
            "max_by(path, length)",
            f"bool_or(path RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}')",
        )
        largest_bytes, largest_path, any_compressed = files_df.selectExpr(
            *agg_exprs
        ).first()
        if (
            largest_bytes > _MAX_UNSPLIT_SIZE_RATIO * split_bytes
            and not any_compressed
            and is_supported_location(largest_path)
        ):
            return read_in_splits(
                files_df, schema, split_bytes, tasks=-(-total_bytes // split_bytes)
            )
    return _read_whole_files(spark, path, schema)


def _read_whole_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.options(
        header=True,
        multiLine=True,
        escape='"',
        # If unset, this defaults to NUL, which is then dropped from quoted fields.
        charToEscapeQuoteEscaping='"',
        # Spark also reads "" as null unless nullValue is overridden, so use a sentinel that no field contains.
        nullValue=uuid4().hex,
        mode="FAILFAST",
        # Validate every field, regardless of which columns the query selects.
        columnPruning=False,
    )
    return reader.csv(path, schema=schema)
