"""Category dictionaries and ordinal encoding.

A dictionary numbers the distinct values of each categorical (string)
column of a fit table from 0, in code-point order of their text; null is
spelled ``'None'``.  Encoding replaces each value with its code and gives
values the dictionary has never seen the code -1.  Codes are plain numbers
to the models; no nominal metadata is attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import qcol

NULL_TEXT = "None"
# Dictionaries up to this many entries are applied as literal maps inside the
# projection; larger ones are applied with a join.
LITERAL_LIMIT = 20_000


def as_text(name: str):
    return F.coalesce(qcol(name).cast("string"), F.lit(NULL_TEXT))


def category_dictionary(fit: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column, value, code) for every string column (or the given ones) of ``fit``."""
    if columns is None:
        columns = [f.name for f in fit.schema.fields if isinstance(f.dataType, T.StringType)]
    if not columns:
        return fit.sparkSession.createDataFrame([], "column string, value string, code int")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in columns])
    distinct = fit.select(F.explode(pairs).alias("p")).select("p.column", "p.value").distinct()
    order = Window.partitionBy("column").orderBy("value")
    return distinct.select("column", "value", (F.row_number().over(order) - 1).cast("int").alias("code"))


def dictionary_entries(dictionary: DataFrame) -> dict[str, dict[str, int]]:
    """The dictionary as {column: {value: code}}, as a model holds it in memory."""
    out: dict[str, dict[str, int]] = {}
    for r in dictionary.collect():
        out.setdefault(r["column"], {})[r["value"]] = int(r["code"])
    return out


def encode_expression(name: str, codes: dict[str, int]):
    """Code of column ``name`` from a literal map; unseen values give -1."""
    if not codes:
        return F.lit(-1)
    pairs = []
    for value, code in sorted(codes.items(), key=lambda kv: kv[1]):
        pairs += [F.lit(value), F.lit(code)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), as_text(name)), F.lit(-1)).cast("int")


def ordinal_encode(df: DataFrame, dictionary: DataFrame | dict[str, dict[str, int]]) -> DataFrame:
    """Replace dictionary columns present in ``df`` by their codes (unseen -> -1).

    Columns of the dictionary missing from ``df`` are skipped; other columns
    pass unchanged.  A large dictionary is applied as broadcast joins.
    """
    if isinstance(dictionary, DataFrame):
        count = dictionary.count()
        if count > LITERAL_LIMIT:
            return _encode_by_join(df, dictionary)
        dictionary = dictionary_entries(dictionary)
    present = {c: codes for c, codes in dictionary.items() if c in df.columns}
    return df.withColumns({c: encode_expression(c, codes) for c, codes in present.items()})


def _encode_by_join(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    columns = [r["column"] for r in dictionary.select("column").distinct().collect() if r["column"] in df.columns]
    out = df
    for c in columns:
        lookup = dictionary.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = (out.join(lookup, as_text(c) == F.col(f"_v_{c}"), "left")
               .withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("int"))
               .drop(f"_v_{c}", f"_c_{c}"))
    return out.select(*df.columns)
