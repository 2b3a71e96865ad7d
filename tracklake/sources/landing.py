"""Read the landing folder line by line, tracking each line's source file and position.

An input file is a `*.csv` file directly in the folder. A file too large for one writer may instead
be stored in chunks, partitioned by first line number:

    landing/monday.csv
    landing/file_name=tuesday.csv/first_line=1/part-0.txt
    landing/file_name=tuesday.csv/first_line=1000000/part-1.txt
"""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tracklake.errors import HiddenInputFileError
from tracklake.sources import files
from tracklake.sources.scratch import materialize, create_scratch_folder

CSV_SUFFIX = ".csv"

# Restored chunks are sized to use all cores, within these limits.
MIN_LINES_PER_CHUNK = 10_000
MAX_LINES_PER_CHUNK = 1_000_000

# By default, a stream ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "3650000d"}

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_CHUNK_PATH_PATTERN = r"/file_name=([^/]+)/first_line=(-?\d+)/[^/]+\z"


def read_landing(
    spark: SparkSession, folder: str, keep_return: bool = False
) -> DataFrame:
    """Read each `line` of the CSV files, stripping a trailing CR unless `keep_return` is set.

    Raises `FileNotFoundError` if there are no input files. Hidden files, which Spark would skip,
    are first copied to a scratch folder, each as a single chunk.
    """
    patterns = [f"{folder}/*{CSV_SUFFIX}"]
    if not files.matches_any(spark, patterns[0]):
        raise FileNotFoundError(f"no *{CSV_SUFFIX} file in {folder}")
    for name in _list_hidden_files(spark, folder):
        patterns.append(create_scratch_folder(spark))
        chunk_path = (
            f"{patterns[-1]}/file_name={quote(name, safe='')}/first_line=1/part-0.txt"
        )
        files.copy_file(spark, f"{folder}/{name}", chunk_path)
    return _lines_with_split(
        spark.read.options(**_TEXT_OPTIONS).text(patterns), keep_return
    )


def read_landing_stream(
    spark: SparkSession, folder: str, max_bytes_per_batch: int
) -> DataFrame:
    """Stream newly arrived files, regardless of age, with the same schema as `read_landing`."""
    check_no_hidden_files(spark, folder)
    options = {
        **_TEXT_OPTIONS,
        **ANY_FILE_AGE,
        "maxBytesPerTrigger": max_bytes_per_batch,
    }
    return _lines_with_split(
        spark.readStream.options(**options).text(f"{folder}/*{CSV_SUFFIX}")
    )


def check_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise `HiddenInputFileError` if the folder has hidden CSV files, which a stream would skip."""
    if names := _list_hidden_files(spark, folder):
        raise HiddenInputFileError(
            f"a stream cannot see {', '.join(names)} in {folder}; rename them"
        )


def strip_trailing_cr(line: Column) -> Column:
    """Strip the carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    return files.matching_names(spark, f"{folder}/[_.]*{CSV_SUFFIX}")


def _lines_with_split(text: DataFrame, keep_return: bool = False) -> DataFrame:
    line = col("value") if keep_return else strip_trailing_cr(col("value"))
    return text.select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split"),
        line.alias("line"),
    )


def add_line_positions(lines: DataFrame) -> DataFrame:
    """Return each `line` of a landing scan with its `file_name`, `split` and `position`."""
    file_name, first_line = _parse_source_path(col("_path"))
    return lines.select(
        file_name.alias("file_name"),
        struct(first_line.alias("first_line"), "_split").alias("split"),
        monotonically_increasing_id().alias("position"),
        "line",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Materialize a landing scan and add each row's `file_name` and 1-based `line_no`.

    Columns may be added after the scan, but rows must not be filtered, reordered or shuffled.

    Spark reads a large file in splits and numbers the rows of a split consecutively. A cumulative
    sum of split sizes gives each split's offset, so no file has to pass through a single task. The
    files are scanned only once, because split boundaries change with the number of executors.
    """
    split_key = ["_path", "_split"]
    materialized = materialize(
        lines.withColumn("_position", monotonically_increasing_id())
    )
    split_sizes = materialized.groupBy(split_key).agg(
        F.min("_position").alias("first"), count("*").alias("size")
    )
    prior_line_count = F.sum("size").over(
        Window.partitionBy("_path").orderBy("_split")
    ) - col("size")
    file_name, first_line = _parse_source_path(col("_path"))
    offset = first_line + prior_line_count - col("first")
    offsets = split_sizes.select(
        *split_key, file_name.alias("file_name"), offset.alias("_offset")
    )
    # Materialize the offsets so Spark knows their size and can broadcast them if small enough.
    return materialized.join(materialize(offsets), split_key).select(
        "file_name",
        expr("_position + _offset AS line_no"),
        *lines.drop(*split_key).columns,
    )


def _parse_source_path(uri: Column) -> tuple[Column, Column]:
    """Extract the logical file name and first line number from a physical file's URI."""
    path = _unescape(uri)
    is_chunk = path.rlike(_CHUNK_PATH_PATTERN)
    name = when(is_chunk, _unescape(regexp_extract(path, _CHUNK_PATH_PATTERN, 1)))
    first_line = when(
        is_chunk, regexp_extract(path, _CHUNK_PATH_PATTERN, 2).cast("long")
    )
    return name.otherwise(substring_index(path, "/", -1)), first_line.otherwise(1)


def _unescape(text: Column) -> Column:
    """Decode percent escapes. Unlike in form encoding, a plus sign in a path is not a space."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def restore_landing(
    lines: DataFrame, folder: str, lines_per_piece: int | None = None
) -> None:
    """Append archived lines to a landing folder as files, so they can be reingested.

    Files are written in chunks to spread large ones across tasks. A gap in line numbers starts a
    new chunk, so every line keeps its original number when read back.
    """
    if lines_per_piece is None:
        target_chunk_size = lines.count() // (
            2 * lines.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_piece = min(
            MAX_LINES_PER_CHUNK, max(MIN_LINES_PER_CHUNK, target_chunk_size)
        )
    chunk_window = Window.partitionBy("file_name", "piece").orderBy("line_no")
    is_consecutive = lag("line_no").over(chunk_window).eqNullSafe(col("line_no") - 1)
    chunks = (
        lines.withColumn("piece", expr(f"line_no DIV {lines_per_piece}"))
        .withColumn("first_line", when(~is_consecutive, col("line_no")))
        .withColumn("first_line", F.max("first_line").over(chunk_window))
        .sortWithinPartitions("file_name", "first_line", "line_no")
        .select("file_name", "first_line", "line")
    )
    writer = chunks.write.mode("append").option("maxRecordsPerFile", 0)
    writer.partitionBy("file_name", "first_line").text(folder)
