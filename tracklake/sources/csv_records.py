"""Parallel CSV reader that supports per-file headers and multiline quoted fields.

Spark's `multiLine` reader uses a single task per file. This reader scans lines in input splits
instead. Whether a line starts inside a quoted field depends only on the number of preceding
quotes, which is counted within each split and then accumulated across the splits of a file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    format_string,
    lit,
    posexplode_outer,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tracklake.functions.csv_fields import (
    NULL_MARKERS,
    inferred_type_sql,
    marker_to_null_sql,
    split_fields,
    try_cast_sql,
    unescape_quotes_sql,
)
from tracklake.functions.sql_text import identifier
from tracklake.sources.landing import (
    add_line_positions,
    read_landing,
    strip_trailing_cr,
)
from tracklake.sources.scratch import materialize

# Name given to an unnamed first column, which holds the exporting tool's row index.
UNNAMED_INDEX = "Unnamed: 0"

# File-level rejection reasons, in the order they are checked.
UNCLOSED_QUOTE = "unclosed_quote"
BAD_QUOTING = "bad_quoting"
EXTRA_FIELD = "surplus_field"

# A record spanning more lines than this is assumed to be caused by an unbalanced quote.
MAX_RECORD_LINES = 100_000

_RECORD_KEY = ["file_name", "record_no"]
_SPLIT_KEY = ["file_name", "split"]


@dataclass(frozen=True)
class CsvFolder:
    """File metadata and parsed records from a folder of CSV files.

    `files` has one row per file: `file_name`, the header `columns`, `record_count`, and the
    `rejection` reason or null. `records` has one row per record of the accepted files: `file_name`,
    a 1-based `record_no`, the file's `columns`, and `fields`, which may be shorter than `columns`.
    """

    files: DataFrame
    records: DataFrame


def scan_csv(
    spark: SparkSession, folder: str, null_markers: tuple[str, ...] = NULL_MARKERS
) -> CsvFolder:
    """Parse a folder's `*.csv` files into records and fields, using RFC 4180 quoting.

    Empty lines between records are skipped, and null markers become nulls. An empty column name
    becomes `Unnamed: <position>`, and duplicate names get the suffixes `.1`, `.2` and so on.
    """
    raw_records, unclosed_files = _assemble_records(
        add_line_positions(read_landing(spark, folder, keep_return=True))
    )
    parsed = materialize(
        raw_records.select(*_RECORD_KEY, split_fields(col("text")).alias("fields"))
    )
    files = materialize(_validate_files(parsed, unclosed_files))
    valid_files = files.where("rejection IS NULL").select("file_name", "columns")
    values_sql = f"transform(fields, text -> {unescape_quotes_sql(marker_to_null_sql('text', null_markers))})"
    records = parsed.where("record_no > 0").join(valid_files, "file_name")
    return CsvFolder(files, records.withColumn("fields", expr(values_sql)))


def read_csv(
    spark: SparkSession, folder: str, null_markers: tuple[str, ...] = NULL_MARKERS
) -> DataFrame:
    """Read well-formed CSV files that share a header, inferring the schema from all rows.

    An unnamed first column becomes `row_no`. Spark's built-in inference supports only one null
    marker, so a single "N/A" would turn a numeric column into strings.
    """
    scanned = scan_csv(spark, folder, null_markers)
    headers = (
        scanned.files.groupBy("columns", "rejection").agg(F.min("file_name")).take(2)
    )
    if len(headers) != 1 or headers[0].rejection:
        raise ValueError(
            f"expected well-formed files with one header, but found {headers}"
        )
    by_column = scanned.records.select(posexplode_outer("fields")).groupBy("pos")
    types = dict(by_column.agg(expr(inferred_type_sql("col"))).collect())
    cast_exprs = (
        f"{try_cast_sql(f'get(fields, {index})', types.get(index, 'double'))} AS {identifier(name)}"
        for index, name in enumerate(headers[0].columns)
    )
    return scanned.records.selectExpr(*cast_exprs).withColumnRenamed(
        UNNAMED_INDEX, "row_no"
    )


def _assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each record's `text` (the header is record 0) and the files with an unclosed quote.

    A split's initial quote state is not known up front, so records are counted for both states.
    """
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("position")
    line_quote_parity = regexp_count("line", lit('"')) % 2
    is_non_empty = ~col("line").isin("", "\r")
    start_counts = (
        count_if(is_non_empty & (col("parity") == state)).over(split_window)
        for state in (0, 1)
    )
    lines_with_counts = materialize(
        lines.withColumn("flips", line_quote_parity)
        .withColumn("parity", (F.sum("flips").over(split_window) - col("flips")) % 2)
        .withColumn("starts", array(*start_counts))
    )
    offsets = materialize(_compute_split_offsets(lines_with_counts))
    record_lines = (
        lines_with_counts.join(offsets.where("NOT unclosed"), _SPLIT_KEY)
        .withColumn("continues", col("parity") != col("quoted"))
        .withColumn("record_no", expr("records_before + starts[quoted] - 1"))
        .where(col("continues") | is_non_empty)
    )
    is_single_line = ~col("continues") & (col("flips") == 0)
    multiline_records = _concat_record_lines(record_lines.where(~is_single_line))
    raw_records = (
        record_lines.where(is_single_line)
        .select(*_RECORD_KEY, "line")
        .union(multiline_records)
    )
    return (
        raw_records.select(*_RECORD_KEY, strip_trailing_cr(col("line")).alias("text")),
        offsets.where("unclosed").select("file_name").distinct(),
    )


def _compute_split_offsets(lines_with_counts: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, record offset and file-level `unclosed` flag."""
    file_window = Window.partitionBy("file_name")
    prior_splits = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        lines_with_counts.groupBy(_SPLIT_KEY)
        .agg(
            expr("sum(flips) AS flips"),
            expr("array(max(starts[0]), max(starts[1])) starts"),
        )
        .withColumn(
            "quoted", (zeroifnull(F.sum("flips").over(prior_splits)) % 2).cast("int")
        )
        .withColumn(
            "records_before",
            zeroifnull(F.sum(expr("starts[quoted]")).over(prior_splits)),
        )
        .withColumn("unclosed", F.sum("flips").over(file_window) % 2 == 1)
        .drop("flips", "starts")
    )


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each record's lines. Oversized records are not collected and become null."""
    within_limit = count("*").over(Window.partitionBy(_RECORD_KEY)) <= MAX_RECORD_LINES
    parts = lines.withColumn(
        "part", when(within_limit, struct("split", "position", "line"))
    )
    text = array_join(sort_array(collect_list("part"))["line"], "\n")
    return parts.groupBy(_RECORD_KEY).agg(when(count("part") > 0, text))


def _validate_files(records: DataFrame, unclosed_files: DataFrame) -> DataFrame:
    header = expr(f"transform(fields, text -> {unescape_quotes_sql('text')})")
    headers = records.where("record_no = 0").select(
        "file_name", _normalize_column_names(header).alias("columns")
    )
    file_stats = records.groupBy("file_name").agg(
        F.max("record_no").alias("record_count"),
        bool_or(col("fields").isNull()).alias("broken"),
        F.max(array_size("fields")).alias("widest"),
    )
    has_extra_fields = col("widest") > array_size("columns")
    rejection = when(col("broken"), BAD_QUOTING).when(has_extra_fields, EXTRA_FIELD)
    validated = headers.join(file_stats, "file_name").withColumn("rejection", rejection)
    unclosed_rejections = unclosed_files.withColumn("rejection", lit(UNCLOSED_QUOTE))
    return validated.drop("broken", "widest").unionByName(
        unclosed_rejections, allowMissingColumns=True
    )


def _normalize_column_names(header: Column) -> Column:
    def fill_empty_name(name: Column, index: Column) -> Column:
        return when(name == "", format_string("Unnamed: %d", index)).otherwise(name)

    def deduplicate_name(name: Column, index: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(header, 1, index), lambda other: other == name)
        )
        return when(
            prior_count > 0, format_string("%s.%d", name, prior_count)
        ).otherwise(name)

    return transform(transform(header, fill_empty_name), deduplicate_name)
