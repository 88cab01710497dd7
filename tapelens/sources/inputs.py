"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapelens.sources.files import Folder
from tapelens.sources.schemas import INPUT_TABLES


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, oldest file first."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        parent, sep, file_name = path.rpartition("/")
        path = f"{parent}{sep}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, input_path(data_dir, name), INPUT_TABLES[name])


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, input_path(data_dir, name), INPUT_TABLES[name])
