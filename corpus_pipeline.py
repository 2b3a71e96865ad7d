"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All but the last preserve the columns of `docs`, regardless
of their names. Every stage returns an empty result for empty input, and long texts are never
truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklake.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules
from tracklake.llm.queries import table
from tracklake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.filter_by_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Rows with no id or no words are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source (including null) by sqrt(source size)."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences.

    Return one row per segment, with its token ids.
    """
    return packing.explode_segments(
        packing.pack_documents(docs, packing.load_word_vocabulary())
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
