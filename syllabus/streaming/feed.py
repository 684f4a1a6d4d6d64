"""The listing feed as a stream, and exactly-once bookkeeping for micro-batches.

Micro-batch outputs are written to one folder per batch id and replaced if
the batch is replayed after a failure, so every stored result is a function
of the batch's input alone: a restart re-runs at most the unfinished batch
and never double-applies one. Streaming progress lives in a checkpoint under
the session's shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import checkpoint_root, path_tag, warehouse_path
from ..sources.tables import LISTINGS, table_path

FEED_VERSION = "v1"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def listing_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw listings read as a file stream with the declared schema.

    A table stored as a folder is streamed file by file; a table stored as a
    single file is picked out of its folder by name.
    """
    reader = spark.readStream.schema(schemas.LISTINGS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, LISTINGS)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{LISTINGS}*.parquet").parquet(data_dir.rstrip("/"))


class BatchStore:
    """Per-batch result folders ``<root>/batch_id=<n>`` read back as one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def read(self, schema=None, before: int | None = None) -> DataFrame | None:
        """All stored batches (optionally only those before ``before``), or None."""
        if not self.exists():
            return None
        df = self.spark.read.option("basePath", self.root).parquet(self.root)
        if before is not None:
            df = df.where(df["batch_id"] < before)
        return df


def job_locations(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) for a streaming job over ``data_dir``."""
    output = warehouse_path(spark, "streams", job)
    tag = path_tag(job, FEED_VERSION, data_dir.rstrip("/"), output)
    return f"{checkpoint_root(spark)}/{job}/{tag}", f"{output}/{tag}"


def run_available(query_builder, checkpoint: str):
    """Run a streaming write until all available input is processed."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
