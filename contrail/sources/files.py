"""File round trips: Parquet tables, split parts, CSV with header, JSON reports.

All writes replace earlier output at the same path, so rerunning a job
rewrites identical files instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path does not exist, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_newest(spark: SparkSession, folder: str, schema: str, by: str) -> Row | None:
    """The row with the highest ``by`` of the JSON pointers in ``folder``, each in a folder of its own.

    Pointers are added and never replaced, so a job that dies while it writes one
    leaves those before it in force.  None if there is no pointer yet.
    """
    try:
        return spark.read.schema(schema).json(f"{folder}/*").orderBy(F.desc(by)).first()
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


def write_parquet(df: DataFrame, path: str) -> None:
    """Write (replacing) a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing an earlier copy, and read it back."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_parts(df: DataFrame, path: str, part_column: str = "split") -> None:
    """Write a table as Parquet partitioned by ``part_column`` (one folder per part)."""
    df.write.mode("overwrite").partitionBy(part_column).parquet(path)


def read_parts(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load_part(spark: SparkSession, path: str, name: str, part_column: str = "split") -> DataFrame:
    """Rows of one stored part, without the part column.

    The filter is on the partition column, so only that part's folder is
    listed and read (partition pruning).
    """
    return read_parts(spark, path).where(F.col(part_column) == F.lit(name)).drop(part_column)


#: Characters that CSV files can't hold in a line, and how they are written.
EMPTY_MARK = "\u0001"
ESCAPES = [("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), (EMPTY_MARK, "\\1")]


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def _unescaped(piece: Column) -> Column:
    for plain, written in ESCAPES[1:]:
        piece = F.replace(piece, F.lit(written), F.lit(plain))
    return piece


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line and one line per row.

    Line breaks in text are written as ``\\n`` and ``\\r`` and a backslash as two, so
    that large files can be read in splits.  Surrounding spaces are kept, and
    empty strings are quoted so that they read back as empty strings while an
    unquoted empty field reads back as null.
    """
    escaped = {}
    for name in _text_columns(df.schema):
        value = F.col(f"`{name}`")
        for plain, written in ESCAPES:
            value = F.replace(value, F.lit(plain), F.lit(written))
        escaped[name] = value
    (df.withColumns(escaped).write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", '""')
       .option("nullValue", "")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with an explicit schema (no inference).

    Quoted empties are read as a control character first, which no written
    text contains (Spark would otherwise read both kinds of empty field as null).
    """
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("emptyValue", EMPTY_MARK)
          .option("mode", "FAILFAST")
          .csv(path))
    plain = {}
    for name in _text_columns(schema):
        raw = F.col(f"`{name}`")
        # Backslashes come in pairs, but for those that begin an escape.
        pieces = F.split(raw, r"\\\\")
        pieces = F.transform(pieces, _unescaped)
        plain[name] = F.when(raw == EMPTY_MARK, F.lit("")).otherwise(F.array_join(pieces, "\\"))
    return df.withColumns(plain)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a (small) report as JSON lines, replacing the earlier report.

    Doubles are written with ``allowNonNumericNumbers`` semantics so NaN
    survives; null fields are written explicitly.
    """
    (df.coalesce(1).write.mode("overwrite")
       .option("ignoreNullFields", False)
       .json(path))


def read_json_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema)
            .option("allowNonNumericNumbers", True)
            .option("mode", "FAILFAST")
            .json(path))


def json_report_roundtrip(df: DataFrame, path: str) -> DataFrame:
    write_json_report(df, path)
    return read_json_report(df.sparkSession, path, df.schema)
