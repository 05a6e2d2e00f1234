"""Reading a relational source in parallel, and reading query results.

Files are read in parallel as they are; a database table is read as one query
per range of an integer column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from contrail.sources.files import is_missing


def read_jdbc_in_slices(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                        num_slices: int, properties: dict | None = None) -> DataFrame:
    """Spark's partitioned JDBC read (one query per range of ``column``)."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_slices, properties=properties or {})


def read_query(spark: SparkSession, query: str, sources: dict[str, Callable[[], DataFrame]],
               empty_schema: str) -> DataFrame:
    """Rows of ``query`` over named sources; if a source is missing, an empty table of ``empty_schema``.

    A faulty query over sources that exist fails.
    """
    try:
        for name, load in sources.items():
            load().createOrReplaceTempView(name)
    except AnalysisException as error:
        if is_missing(error):
            return spark.createDataFrame([], empty_schema)
        raise
    return spark.sql(query)
