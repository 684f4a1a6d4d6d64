"""Catalog tables, views and report folders written by the batch jobs.

Tables are Parquet tables in a catalog database. A writer never touches the files of
the table it replaces: it writes a new version to a folder of its own and then points
the table there. Whoever began to read before goes on reading the old rows, and a job
that stops midway leaves the old table in place. Rerunning a job, or a whole refresh
stopped midway, ends in the same state.
"""

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_tag, warehouse_path
from ..vocab import MAX_KEYWORD_LENGTH

DEFAULT_DATABASE = "course_catalogue"
# A bucket of the clustered courses with more rows than this is written by several tasks.
ROWS_PER_WRITER = 1_000_000

# Folders of table versions that this process wrote and has replaced since.
_replaced: list[str] = []
_current: dict[str, str] = {}


def database_of(data_dir: str) -> str:
    """The database for the tables made from one data folder, so that reports on two folders don't mix."""
    return f"{DEFAULT_DATABASE}_{path_tag(data_dir.rstrip('/'))}"


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def new_version_folder(spark: SparkSession, database: str, table: str) -> str:
    """A folder for the next version of a table."""
    return warehouse_path(spark, f"{database}.db", table, uuid4().hex)


def _remember(name: str, folder: str) -> None:
    if name in _current:
        _replaced.append(_current[name])
    _current[name] = folder


def point_table(stored: DataFrame, folder: str, database: str, table: str, columns: str | None = None) -> DataFrame:
    """Make ``folder``, which holds the rows of ``stored``, the files of a catalog table.

    ``columns`` declares the columns where their types differ from those in the files.
    """
    spark = stored.sparkSession
    name = qualified(database, table)
    location = folder.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    same = spark.catalog.tableExists(name) and columns is None and spark.table(name).dtypes == stored.dtypes
    if same:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        declared = columns or ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in stored.schema)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({declared}) USING parquet LOCATION '{location}'")
    _remember(name, folder)
    return spark.table(name)


def save_tables(tables: dict[str, DataFrame], database: str, check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, DataFrame]:
    """Write several tables, then replace all of them together.

    ``check`` gets the tables as written and raises an error to keep the old ones.
    """
    stored, folders = {}, {}
    for table, df in tables.items():
        folders[table] = new_version_folder(df.sparkSession, database, table)
        df.write.parquet(folders[table])
        stored[table] = df.sparkSession.read.schema(df.schema).parquet(folders[table])
    if check:
        check(stored)
    return {table: point_table(df, folders[table], database, table) for table, df in stored.items()}


def save_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Write ``df`` as a Parquet table, replacing any previous one, also one of an earlier session."""
    return save_tables({table: df}, database)[table]


def remove_replaced_versions(spark: SparkSession) -> int:
    """Delete the files of all table versions that this process wrote and replaced; their number.

    Call it when no report that began before the replacement is still running.
    """
    count = len(_replaced)
    while _replaced:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_replaced.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return count


class KeywordTooLong(ValueError):
    """A keyword exceeds the keyword table's length limit."""


def write_keyword_table(terms: DataFrame, database: str = DEFAULT_DATABASE, table: str = "keywords", max_length: int = MAX_KEYWORD_LENGTH) -> DataFrame:
    """Recreate the keyword table from ``terms`` (column ``keyword``).

    Terms are stored exactly as given. A term longer than ``max_length``
    characters fails the job before anything is replaced; the column is
    also declared VARCHAR(max_length), which Spark enforces on later inserts.
    """
    spark = terms.sparkSession
    too_long = terms.where(F.length("keyword") > max_length).limit(1).collect()
    if too_long:
        raise KeywordTooLong(f"keyword longer than {max_length} characters: {too_long[0]['keyword']!r}")
    folder = new_version_folder(spark, database, table)
    terms.select("keyword").write.parquet(folder)
    return point_table(terms.select("keyword"), folder, database, table, f"keyword VARCHAR({max_length})")


def write_clustered(courses: DataFrame, database: str = DEFAULT_DATABASE, table: str = "courses_clustered", buckets: int | None = None) -> DataFrame:
    """Store courses partitioned by creation year and bucketed by instructor id.

    Year partitions let date filters skip whole folders; buckets sorted by
    instructor id let joins and aggregations on the instructor key read
    co-located data without a shuffle. A task gets whole buckets, so that each
    year has about one file for each bucket. Only a bucket with more than
    ``ROWS_PER_WRITER`` courses is shared among tasks, so that an instructor
    with very many courses isn't left to one. Rows with NULL dates or ids go to the
    NULL partition and bucket. The bucket count defaults to the session's
    shuffle partition count.
    """
    spark = courses.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    # The bucket that Spark's writer puts a row in.
    bucket = F.pmod(F.hash("instructors_id"), F.lit(n)).alias("_bucket")
    writers = courses.groupBy(bucket).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_WRITER).alias("_writers"))
    laid_out = (
        courses.select("*", F.year("created_date").alias("created_year"), bucket)
        .join(F.broadcast(writers), "_bucket")
        .repartition(n, "_bucket", F.pmod(F.xxhash64("course_id"), F.col("_writers")))
        .drop("_bucket", "_writers")
    )
    name, written, folder = qualified(database, table), qualified(database, f"{table}_{uuid4().hex}"), new_version_folder(spark, database, table)
    (
        laid_out.write.format("parquet")
        .partitionBy("created_year")
        .bucketBy(n, "instructors_id")
        .sortBy("instructors_id")
        .option("path", folder)
        .saveAsTable(written)
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {name}")
    _remember(name, folder)
    return spark.table(name)


def row_counts(tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    """One row for each entry: its name and its number of rows."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def export_reports(reports: dict[str, DataFrame], output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write each report to ``output_dir/<name>``, replacing earlier output.

    Returns (report_name, row_count) counted from the folders as read back.
    """
    spark = next(iter(reports.values())).sparkSession
    base = output_dir.rstrip("/")
    for name, df in reports.items():
        df.write.mode("overwrite").format(fmt).save(f"{base}/{name}")
    return row_counts({name: spark.read.format(fmt).load(f"{base}/{name}") for name in reports}, "report_name")
