"""Spark session setup and default configuration."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only when neither the cluster nor the caller has set a value.
DEFAULTS = {"spark.sql.session.timeZone": "UTC"}


def start_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and its resources are configured by `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(conf or {}))
        .getOrCreate()
    )
    defaults = dict(DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def task_heap_mb(spark: SparkSession) -> int:
    """Return the JVM heap size per task, in MB."""
    sc = spark.sparkContext
    conf = sc.getConf()
    is_local = re.fullmatch(r"local(\[.*\])?", sc.master)
    heap_size = conf.get(
        "spark.driver.memory" if is_local else "spark.executor.memory", "1g"
    )
    cores = int(conf.get("spark.executor.cores", str(sc.defaultParallelism)))
    return (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsMb(heap_size)
        // cores
    )
