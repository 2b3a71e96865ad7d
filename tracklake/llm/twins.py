"""Group equivalent n-gram sets under one representative without changing any similarity.

An n-gram unique to one set adds to that set's size but not to any intersection. Sets of equal size
that differ only in such n-grams are equivalent: they all have the same similarity to any other set.
Pages generated from one template form a single equivalence class, however many there are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tracklake.sources.scratch import materialize


def with_representatives(
    sets: DataFrame, ngrams: DataFrame, threshold: float
) -> DataFrame:
    """Assign each set (`doc_id`, `set_size`, `copies`) a representative to use in comparisons.

    `ngrams` has `doc_id` and `ngram` rows for all sets that could be linked. The added columns are:

    - `stand_in`: the representative, which is the lowest id in the set's equivalence class;
    - `stands_for`: the total number of documents in the class;
    - `is_mutual`: whether sets within the class meet the similarity threshold with each other;
    - `can_link`: whether the set shares enough of its n-grams to be similar to any other.
    """
    with_signatures = sets.join(_shared_ngram_signatures(ngrams), "doc_id", "left")
    keyed_sets = materialize(
        with_signatures.withColumn(
            "shape", struct("set_size", "shared", "shared_digest")
        )
    )
    representatives = keyed_sets.groupBy("shape").agg(
        F.min("doc_id").alias("stand_in"), F.sum("copies").alias("stands_for")
    )
    shared_count = zeroifnull("shared")
    set_size = col("set_size")
    return keyed_sets.join(materialize(representatives), "shape").select(
        *sets.columns,
        "stand_in",
        "stands_for",
        (shared_count / (2 * set_size - shared_count) >= threshold).alias("is_mutual"),
        (shared_count / set_size >= threshold).alias("can_link"),
    )


def _shared_ngram_signatures(ngrams: DataFrame) -> DataFrame:
    """Return the count and a digest of the n-grams that each set shares with other sets.

    Unshared n-grams are appended a second time so they cancel out of the signed sum and the XOR.
    This avoids using frequent n-grams as join keys.
    """
    doc_freqs = ngrams.groupBy("ngram").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    unshared = doc_freqs.where(col("n") == 1).select("doc_id", "ngram", lit(-1))
    signed = ngrams.select("doc_id", "ngram", lit(1).alias("sign")).union(unshared)
    digest = array(bit_xor("ngram"), bit_xor(xxhash64("ngram")))
    return signed.groupBy("doc_id").agg(
        F.sum("sign").alias("shared"), digest.alias("shared_digest")
    )
