"""Write and read WARC archives, and make whole-file gzip archives splittable.

A WARC file compressed as a single stream can only be read sequentially, by one task.
`normalise_archives` does that read once, rewriting each record as a separate gzip member and
storing its offset in a sidecar index. Records can then be fetched in parallel by random access.

Executors open the archives with Arrow, so folders must be on storage accessible to both Spark and
Arrow, such as a shared mount, HDFS or S3. A file gets its final name only once complete, and a
retried task writes the same name. Output folders must be new or empty; existing data is never
overwritten.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.frames import create_small_df
from tracklake.llm.bloom import BloomFilter
from tracklake.llm.kernels import archives
from tracklake.sources import files
from tracklake.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.gz"

INDEX_SCHEMA = """
    archive string, offset long, length long,
    record_type string, record_id string, target_uri string
"""
RECORDS_SCHEMA = f"""
    {INDEX_SCHEMA}, headers map<string, string>, http_headers map<string, string>,
    payload_digest string, payload binary
"""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per `page_id, url, html` row, as one gzip stream per partition.

    Returns each `archive` with its `records` count. Among pages with identical payloads, the one
    with the largest id is written as a response record and the rest as revisit records. Only
    candidate duplicates are shuffled.

    - A null `html` becomes an empty payload, and payloads are never truncated.
    - A null or empty `url` becomes `about:blank`. Invalid header characters are percent-encoded.
    - A null `page_id` sorts lowest. Rows tied for the largest id are all written as responses.
    - Other columns are ignored, and an empty table produces no archive.
    """
    _prepare_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(archives.write_partition, folder, date, compression_level)
    return materialize(
        _deduplicate_payloads(pages).mapInArrow(write, "archive string, records long")
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each `.warc.gz` in `source` to `target`, with a gzip member per record and an index.

    Returns each `archive` with its `records` count, its new size in `bytes`, and any corruption in
    `damage`. Records before the point of corruption are kept. Each archive is streamed once, in a
    separate task.
    """
    names = [
        name
        for name in files.list_names(spark, source)
        if name.endswith(ARCHIVE_SUFFIX)
    ]
    if hidden := [name for name in names if name.startswith(("_", "."))]:
        raise ValueError(
            f"Spark would not read the index of {', '.join(hidden)}; rename them"
        )
    _prepare_output_folder(spark, target)
    tasks = create_small_df(spark, enumerate(names), "task int, archive string")
    results = tasks.repartitionById(max(len(names), 1), "task").mapInArrow(
        partial(archives.normalise_files, source, target, compression_level),
        "archive string, records long, bytes long, damage string",
    )
    return materialize(results)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a normalised folder, with one `INDEX_SCHEMA` row per record."""
    reader = spark.read.schema(INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{archives.INDEX_SUFFIX}"
    )
    return reader.json(folder, mode="FAILFAST")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch one `RECORDS_SCHEMA` row for each row of `index`, which may be pre-filtered.

    Header names are lower-cased. `payload_digest` is the base32 SHA-1 of the payload that was
    read. Revisit records have no payload and report their declared digest instead.
    """
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ["archive", "offset"]
    locations = index.select(*sort_keys, "length").repartitionByRange(
        num_partitions, *sort_keys
    )
    fetch = partial(
        archives.fetch_records,
        folder,
        to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA)),
    )
    return locations.sortWithinPartitions(sort_keys).mapInArrow(fetch, RECORDS_SCHEMA)


def page_records(records: DataFrame) -> DataFrame:
    """Extract page metadata and target URIs from records written by `write_archives`."""
    content_length = col("http_headers")["content-length"].cast("long")
    return records.select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        coalesce(length("payload"), content_length).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
        "target_uri",
    )


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return each page's `payload`, with `refers_to` set to the original page's id for duplicates.

    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    digest = sha2("payload", 256)
    by_digest = payloads.groupBy(digest.alias("digest")).agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )
    duplicates = materialize(by_digest.where(col("pages") > 1))
    candidates, unique = BloomFilter.of(duplicates, col("digest")).split(
        payloads, digest
    )
    original_id = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    matched = candidates.join(duplicates, digest == col("digest"), "left")
    matched = matched.select(*payloads.columns, original_id.alias("refers_to"))
    return matched.unionByName(unique, allowMissingColumns=True)


def _prepare_output_folder(spark: SparkSession, folder: str) -> None:
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
