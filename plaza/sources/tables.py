"""Batch and stream access to the tables of a folder.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``, either one file or
a folder of part files. Reads always use the explicit schema, so Catalyst
can push filters and prune columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaza.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _storage(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _storage(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder unless it exists, so that a stream can watch it."""
    fs, hadoop_path = _storage(spark, path)
    fs.mkdirs(hadoop_path)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: every new part file is new input.

    A table stored as a single file is streamed from its parent folder with a
    file-name filter, since a file stream source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
