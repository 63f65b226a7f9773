"""Batch reads of the stored tables.

Each table is one Parquet dataset under a data folder.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a job wrote, in its declared types; an empty table if no row survived."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # so that plans leave out what is joined with it
