"""How rows are kept between steps and handed to Python workers."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from syllabus.session import checkpoint_root

#: Most bytes of rows in one batch for a Python worker.
BATCH_BYTES = "8MB"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_DEFAULT = "67108864b"


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` and read them back, which cuts their lineage.

    Columns of numbers take about a third of the space that a checkpoint needs, and
    later steps read only the columns they use.
    """
    folder = f"{checkpoint_root(rows.sparkSession)}/rows-{uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def limit_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in batches of at most ``BATCH_BYTES``.

    Spark's own limit is 64 MB, which each running task needs several times over, in
    Java's buffers and in its Python worker. A limit chosen for the session stays.
    """
    if spark.conf.get(_BATCH_SETTING, _SPARK_DEFAULT) == _SPARK_DEFAULT:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
