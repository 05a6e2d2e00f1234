"""Fingerprints from the hashes of all five-word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WORD_BREAK = r"[\x20\x09-\x0D]+"


def sketch(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The hashes of all the text's shingles, each once and sorted, as array<bigint>.

    None is left out, so the share of one sketch found in another is their
    containment whatever the lengths, also for texts of a few words.  A text of fewer words than a shingle is one shingle; null, empty and
    blank texts have an empty sketch.
    """
    hashes = F.transform(
        F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != ""),
        lambda w: F.xxhash64(w),
    )

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - (words - 1), F.lit(1))
        windows = F.transform(
            F.sequence(F.lit(1), last),
            # Bits above the sign are dropped: hashes are uniform in [0, 2**63).
            lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + (k - 1)) for k in range(words)]), 1),
        )
        return F.when(F.size(h) > 0, windows).otherwise(F.array().cast("array<bigint>"))

    return F.sort_array(F.array_distinct(_let(hashes, shingles)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller sketch that is in the other, 0 to 1.

    Two empty sketches are alike (1); an empty and a non-empty one are not (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
        .when(smaller == 0, F.lit(0.0))
        .otherwise(F.size(F.array_intersect(a, b)) / smaller)
    )


def as_text(fingerprint: Column) -> Column:
    """The sketch as comma-separated hexadecimal hashes."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), ",")


def with_next_document(docs: DataFrame, columns: list[str], buckets: int = 64) -> DataFrame:
    """Each row with the columns of the next one in descending ``doc_id``, as ``next_*``.

    After the smallest id comes the largest.  Rows are dealt into ``doc_id``
    ranges; a copy of each range's first row joins the range before it, so
    every range is ordered by itself.  Ids must not be null; equal ids are
    neighbours in any order.  A single row is its own successor.
    """
    shares = [i / buckets for i in range(1, buckets)]
    bounds = docs.select(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []
    bounds = F.lit(sorted(set(bounds))) if bounds else F.array().cast("array<bigint>")
    ranged = docs.select(
        "doc_id", *columns, F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))).alias("range")
    )
    # One row per range: its highest id, and the range that the row with this id closes.
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top_id"))
    by_range = Window.orderBy("range")
    tops = tops.select(
        "range", "top_id",
        F.coalesce(F.lead("range").over(by_range), F.min("range").over(Window.partitionBy())).alias("follows"),
    )
    copies = F.when(
        F.col("doc_id") == F.col("top_id"),
        F.array(
            F.struct(F.col("range"), F.lit(False).alias("is_copy")),
            F.struct(F.col("follows").alias("range"), F.lit(True).alias("is_copy")),
        ),
    ).otherwise(F.array(F.struct(F.col("range"), F.lit(False).alias("is_copy"))))
    dealt = ranged.join(F.broadcast(tops), "range").select("doc_id", *columns, F.inline(copies))
    # A copied row closes its range, whatever its id.
    order = Window.partitionBy("range").orderBy("is_copy", F.desc("doc_id"))
    return dealt.select(
        "doc_id", "is_copy", *columns, *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    ).where(~F.col("is_copy")).drop("is_copy")


def with_tail_replaced(text: Column, other: Column) -> Column:
    """``text`` with its last third of characters replaced by as many from the start of ``other``."""
    third = F.floor(F.char_length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - third), F.substring(other, F.lit(1), third))
