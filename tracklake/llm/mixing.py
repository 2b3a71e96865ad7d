"""Mix sources to target weights using Poisson sampling.

A source's sampling rate is the expected number of copies per document needed to reach its target
share of the output characters. Each document's copy count is drawn by evaluating the inverse
Poisson CDF at a hash of the document, so sampling is deterministic across reruns and task retries.

- A null `source` is treated as a separate source, keyed by `None` in the weights.
- Null or empty text counts as one character; long texts count at their full length.
- Rows with the same `doc_id` (including null) and text are sampled independently and shuffled like
  any other rows. Which duplicate receives which draw is unspecified.
- Empty input produces empty output. All other columns pass through, regardless of their names.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tracklake.frames import create_small_df
from tracklake.functions.columns import stable_uniform
from tracklake.llm.bloom import BloomFilter
from tracklake.llm.columns import running_totals, sanitize_text
from tracklake.sources.scratch import materialize

# Maximum number of copies of one document that a task generates in a single chunk.
COPIES_PER_CHUNK = 1024

# The CDF table covers this many standard deviations, plus a fixed margin, on each side of the
# mean. The truncated tail probability is below the resolution of a 53-bit uniform draw.
_POISSON_TAIL_STDDEVS = 9
_POISSON_TAIL_MARGIN = 20


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's `size` in characters, target `share` and sampling `rate`.

    `weights` are normalised over the sources present in `docs`; unlisted sources get zero weight.
    If `weights` is omitted, each source is weighted by `size ** (1 / temperature)`. The expected
    output size is `epochs` times the input size.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive; weights and epochs must not be negative"
        )
    doc_size = greatest(length(sanitize_text()), lit(1))
    source_sizes = materialize(
        docs.groupBy(_source_column()).agg(F.sum(doc_size).alias("size"))
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_small_df(
            docs.sparkSession, weights.items(), "named string, weight double"
        )
        weighted = source_sizes.join(
            weights_df, col("source").eqNullSafe(col("named")), "left"
        ).fillna(0.0)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per sampled copy, in a random order independent of input partitioning.

    Each row contains the full `document` struct, its source's `rate`, the number of `copies`, a
    zero-based `copy_no`, and the `shuffle_key` in [0, 1) that orders the output. Keys are uniform,
    so equal-width ranges give balanced partitions without a sampling pass.
    """
    cdfs = materialize(_build_poisson_cdfs(rates.where(col("rate") > 0)))
    keyed_docs = _assign_identities(docs).withColumn(
        "draw", stable_uniform(col("identity"), seed)
    )
    sampled = keyed_docs.join(
        cdfs, keyed_docs["source"].eqNullSafe(cdfs["source"])
    ).select("document", "identity", "rate", _inverse_cdf(col("draw")).alias("copies"))
    needs_repartition = not cdfs.where(col("rate") > COPIES_PER_CHUNK).isEmpty()
    sort_key = stable_uniform(struct("identity", "copy_no"), seed)
    copies = _explode_copies(
        sampled.where(col("copies") > 0), needs_repartition
    ).withColumn("shuffle_key", sort_key)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        copies.select("document", "rate", "copies", "copy_no", "shuffle_key")
        .repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle `docs`, preserving its columns. See `compute_source_rates` for weighting."""
    rates = compute_source_rates(docs, weights, temperature, epochs)
    return replicate(docs, rates, seed).select("document.*")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _assign_identities(docs: DataFrame) -> DataFrame:
    """Return each `document` with its `source` and a per-row `identity` hash that seeds its draws.

    Only rows with a potentially duplicated `doc_id` are shuffled for disambiguation.
    """
    keyed_docs = docs.select(
        struct("*").alias("document"),
        _source_column(),
        xxhash64("doc_id", "text").alias("identity"),
    )
    duplicate_ids = materialize(docs.groupBy("doc_id").count().where(col("count") > 1))
    if duplicate_ids.isEmpty():
        return keyed_docs
    bloom_filter = BloomFilter.of(duplicate_ids, col("doc_id"))
    possible_duplicates, unique_docs = bloom_filter.split(
        keyed_docs, col("document.doc_id")
    )
    return unique_docs.union(_disambiguate_identities(possible_duplicates))


def _disambiguate_identities(df: DataFrame) -> DataFrame:
    """Rehash each duplicate `identity` with its row number in the group, except for the first row.

    Rows are numbered within each input partition and then offset, so no task receives a whole
    group. The result is materialized because a retried task could number rows in a different order.
    """
    df = materialize(df.withColumn("part", spark_partition_id()))
    group_keys = ["identity", "part"]
    running_count = F.sum("count").over(Window.partitionBy("identity").orderBy("part"))
    offsets = (
        df.groupBy(group_keys)
        .count()
        .withColumn("before", running_count - col("count"))
    )
    row_number = col("before") + F.row_number().over(
        Window.partitionBy(group_keys).orderBy("source")
    )
    numbered = df.join(offsets, group_keys).withColumn("place", row_number)
    unique_identity = when(col("place") > 1, xxhash64("identity", "place")).otherwise(
        col("identity")
    )
    return materialize(
        numbered.select("document", "source", unique_identity.alias("identity"))
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's unnormalised Poisson CDF (`cumulative`), starting at `fewest` copies.

    Uses the recurrence P(k) = P(k - 1) * rate / k. Evaluating it in log space from the table's
    lower bound supports rates at which `exp(-rate)` would underflow.
    """
    rate = col("rate")
    half_width = _POISSON_TAIL_STDDEVS * sqrt(rate) + _POISSON_TAIL_MARGIN
    min_copies = greatest(floor(rate - half_width), lit(0))
    log_ratios = transform(
        sequence(min_copies, ceil(rate + half_width)),
        lambda k, i: when(i > 0, log(rate / k)).otherwise(0.0),
    )
    pmf = transform(
        running_totals(log_ratios, "double"), lambda log_mass: exp(log_mass)
    )
    cdf = running_totals(pmf, "double")
    return rates.select(
        "source", rate, min_copies.alias("fewest"), cdf.alias("cumulative")
    )


def _inverse_cdf(uniform_draw: Column) -> Column:
    threshold = uniform_draw * element_at("cumulative", -1)
    return col("fewest") + size(
        F.filter("cumulative", lambda cdf_value: cdf_value <= threshold)
    )


def _explode_copies(sampled: DataFrame, needs_repartition: bool) -> DataFrame:
    """Explode rows into numbered copies, optionally repartitioning the chunks across tasks first."""
    last_copy_no = col("copies") - 1
    chunks = sampled.withColumn(
        "first", explode(sequence(lit(0), last_copy_no, lit(COPIES_PER_CHUNK)))
    )
    if needs_repartition:
        num_partitions = sampled.sparkSession.sparkContext.defaultParallelism
        chunks = chunks.repartition(num_partitions, "identity", "first")
    copy_numbers = sequence(
        "first", least(col("first") + COPIES_PER_CHUNK - 1, last_copy_no)
    )
    return chunks.withColumn("copy_no", explode(copy_numbers))
