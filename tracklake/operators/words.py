"""Term weights for a word cloud.

Duplicate values are grouped and counted first, so each distinct value (such as a genre) is
tokenised only once, regardless of how many tracks share it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    log,
    posexplode,
    when,
)

from tracklake.functions.text import extract_words
from tracklake.operators.ranking import top_rows
from tracklake.sources.scratch import materialize

# Common words that carry no genre information.
STOP_WORDS = ("a", "an", "and", "for", "in", "of", "on", "the", "to", "with")

CLOUD_SIZE = 200

# The log-likelihood ratio above which a bigram is treated as a phrase.
PHRASE_THRESHOLD = 30.0


def word_frequency(
    table: DataFrame,
    column: str,
    stop_words: Sequence[str] = STOP_WORDS,
    size: int = CLOUD_SIZE,
) -> DataFrame:
    """Return the most frequent words in a text column, weighted relative to the highest count."""
    counts = (
        _tokenize(table, column)
        .select(explode("words").alias("word"), "copies")
        .where(~col("word").isin(*stop_words))
        .groupBy("word")
        .agg(F.sum("copies").alias("word_count"))
    )
    return _top_weighted_terms(counts, "word", "word_count", size)


def phrase_frequency(
    table: DataFrame,
    column: str,
    stop_words: Sequence[str] = STOP_WORDS,
    size: int = CLOUD_SIZE,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Return the most frequent words and two-word phrases in a text column.

    A plural is merged into its singular if both occur. A bigram without stop words is treated as a
    phrase if it occurs significantly more often than expected by chance. Bigrams never span rows.
    Each phrase's count is subtracted from the counts of its two words.
    """
    next_word = get("words", col("position") + 1)
    tokens = (
        _tokenize(table, column)
        .select("*", posexplode("words").alias("position", "word"))
        .where(~col("word").isin(*stop_words))
    )
    bigram = when(~next_word.isin(*stop_words), concat("word", lit(" "), next_word))
    raw_counts = (
        tokens.select(explode(array("word", bigram)).alias("term"), "copies")
        .dropna()
        .groupBy("term")
        .agg(F.sum("copies").alias("term_count"))
    )
    terms = materialize(_merge_plurals(materialize(raw_counts)))
    is_bigram = col("term").contains(" ")
    unigrams = terms.where(~is_bigram)
    count_deltas = _find_collocations(
        terms.where(is_bigram), unigrams, threshold
    ).selectExpr(
        "stack(3, term, term_count, first, -term_count, second, -term_count) AS (term, term_count)"
    )
    counts = (
        unigrams.union(count_deltas)
        .groupBy("term")
        .agg(is_bigram.alias("is_phrase"), F.sum("term_count").alias("term_count"))
        .where("term_count > 0")
    )
    return _top_weighted_terms(counts, "term", "term_count", size)


def _tokenize(table: DataFrame, column: str) -> DataFrame:
    value_counts = table.groupBy(column).agg(count("*").alias("copies"))
    return value_counts.select(extract_words(col(column)).alias("words"), "copies")


def _top_weighted_terms(
    counts: DataFrame, term_col: str, count_col: str, size: int
) -> DataFrame:
    top = top_rows(counts, [desc(count_col), term_col], size)
    return top.withColumn(
        "weight", col(count_col) / F.max(count_col).over(Window.partitionBy())
    )


def _merge_plurals(terms: DataFrame) -> DataFrame:
    """Merge each term ending in a single "s" into its singular form, if that also occurs."""
    singulars = terms.where(~col("term").endswith("s")).selectExpr(
        "term || 's' AS term", "term AS singular"
    )
    return (
        terms.join(singulars, "term", "left")
        .groupBy(coalesce("singular", "term").alias("term"))
        .agg(F.sum("term_count").alias("term_count"))
    )


def _find_collocations(
    bigrams: DataFrame, unigrams: DataFrame, threshold: float
) -> DataFrame:
    """Find positively associated bigrams using Dunning's log-likelihood ratio (1993)."""
    total = float(unigrams.agg(F.sum("term_count")).first()[0] or 1)
    with_word_counts = (
        bigrams.selectExpr(
            "*",
            "split_part(term, ' ', 1) AS first",
            "split_part(term, ' ', 2) AS second",
        )
        .join(unigrams.toDF("first", "first_count"), "first")
        .join(unigrams.toDF("second", "second_count"), "second")
    )
    joint, first, second = (
        col(name).cast("double")
        for name in ("term_count", "first_count", "second_count")
    )
    observed = (joint, first - joint, second - joint, total - first - second + joint)
    marginals = (first, total - first, second, total - second)
    llr = 2 * (
        sum(map(_x_log_x, observed))
        - sum(map(_x_log_x, marginals))
        + _x_log_x(lit(total))
    )
    return with_word_counts.where((joint * total > first * second) & (llr > threshold))


def _x_log_x(x: Column) -> Column:
    return when(x > 0, x * log(x)).otherwise(0.0)
