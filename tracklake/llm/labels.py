"""Binary document labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def extract_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `doc_id, label` row per labelled document.

    Rows with a null id, or with a value other than 0 or 1 in `column`, are dropped. Conflicting
    labels for a document resolve to 1.
    """
    raw_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"), col(column).alias("label")
    )
    valid_labels = raw_labels.where(
        col("doc_id").isNotNull() & col("label").cast("double").isin(0.0, 1.0)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("long").alias("label")
    )
