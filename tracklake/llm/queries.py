"""Predefined queries that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tracklake.llm import (
    exact_dedup,
    jaccard_join,
    mixing,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    suffix_dedup,
    toxicity,
    warc,
)
from tracklake.sources.scratch import create_scratch_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join.similarity_classes(table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and checksum."""
    docs = table(spark, data_dir, "documents")
    sequences = packing.pack_documents(docs, packing.load_word_vocabulary())
    checksum = crc32("ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packing.explode_segments(sequences).select(columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    copies = mixing.replicate(docs, mixing.compute_source_rates(docs))
    return copies.select("document.*", "rate", "copies", "copy_no", "shuffle_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, from a model trained on 4 of 5 folds."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(model.score(docs), held_out, threshold=0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, from a model trained on 3 of 4 folds."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = quality_model.fit_quality(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(model.score(docs), held_out, threshold=0.7)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results. `base_failed` means too short or too repetitive."""
    base_failed = arrays_overlap("failed", lit(["n_words", "repeat_word_ratio"]))
    return quality_rules.quality_report(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its duplicate group, ignoring whitespace."""
    return exact_dedup.find_duplicate_groups(table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest for the base rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise the archives, and read the pages back via the index."""
    scratch_dir = create_scratch_folder(spark)
    raw_dir = f"{scratch_dir}/whole"
    indexed_dir = f"{scratch_dir}/indexed"
    warc.write_archives(table(spark, data_dir, "pages"), raw_dir)
    warc.normalise_archives(spark, raw_dir, indexed_dir)
    return warc.page_records(
        warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return suffix_dedup.remove_repeated_passages(table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    detail_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *detail_columns
    )
