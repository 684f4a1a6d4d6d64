"""Reading the raw catalogue tables with their declared schemas.

Raw files are read with the schema declared in ``syllabus.schemas`` rather
than an inferred one, and a file whose columns or types differ fails the job
instead of being silently coerced.
"""

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas

LISTINGS = "course_listings"
INSTRUCTORS = "instructor_profiles"
KEYWORDS = "topic_keywords"
OFFERS = "course_offers"

#: Schemas of this many files are read at the same time.
FILES_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A raw file does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _field_types(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, path: str) -> None:
    if _field_types(found) != _field_types(declared):
        raise SchemaMismatch(
            f"{path}: expected {_field_types(declared)}, found {_field_types(found)}"
        )


def read_declared(spark: SparkSession, path: str, schema: StructType, verify: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail if any file disagrees.

    Verification reads the footer of each file by itself: in a merged schema, a
    file that lacks a column would pass and its values would become null.
    """
    if verify:
        files = list(map(unquote, spark.read.schema(schema).parquet(path).inputFiles()))
        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            for file, found in zip(files, pool.map(lambda file: spark.read.parquet(file).schema, files)):
                check_schema(found, schema, file)
    return spark.read.schema(schema).parquet(path)


def read_listings(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    return read_declared(spark, table_path(data_dir, LISTINGS), schemas.LISTINGS_RAW, verify)


def read_instructors(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    return read_declared(spark, table_path(data_dir, INSTRUCTORS), schemas.INSTRUCTORS_RAW, verify)


def read_keywords(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    return read_declared(spark, table_path(data_dir, KEYWORDS), schemas.KEYWORDS, verify)


def read_offers(spark: SparkSession, data_dir: str, verify: bool = False) -> DataFrame:
    return read_declared(spark, table_path(data_dir, OFFERS), schemas.OFFERS_RAW, verify)
