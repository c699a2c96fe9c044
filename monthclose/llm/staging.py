"""Intermediate tables, written to the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthclose.session import new_run_dir


#: Texts and token ids are long, so Python workers get them in batches of fewer rows than Spark's 10,000.
ROWS_PER_BATCH = 1_000


def use_short_batches(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> None:
    """Bound the memory of Python workers for this session, unless it asks for shorter batches itself."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The written table cuts the lineage: a lost executor only costs the tasks
    that were reading it, and later steps do not compute it again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
