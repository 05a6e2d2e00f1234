"""Spelling variants: words one letter apart from a much more frequent one.

All words that one inserted, deleted or replaced letter could make are generated
where a word is stored, and looked up in Bloom filters of the vocabulary.  Only
those that a filter holds are shuffled to the vocabulary, which sorts out the false ones.
The filters are divided by word length, so that a task loads only those of the lengths it meets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.batches import slices
from contrail.llm.shingles import mix

#: Words are runs of these letters; capitals from A to Z count as small ones.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
COUNTED = 200_000

#: Words of so many letters and more share a filter.
LONG = 40
#: Size of all filters at most.  They have two bytes a word up to there; beyond, more words are looked up in vain.
FILTER_BYTES = 1 << 30
WORDS_PER_BLOCK = 4
#: Filters are built in parts of so many 64-bit blocks.
PART = 1 << 16

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))
_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """word and n, its occurrences in all rows of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                # On bytes, lower() changes nothing but A to Z.
                found.update(WORD.findall((text or b"").lower().decode("utf-8", "replace")))
            if len(found) > COUNTED:
                yield counted(found)
                found.clear()
        yield counted(found)

    def counted(found: Counter[str]) -> pa.RecordBatch:
        rows = {word: n for word, n in found.items() if len(word) >= min_letters}
        return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.string()), pa.array(list(rows.values()), pa.int64())], ["word", "n"])

    words = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.ones(1, np.uint64), np.full(n, _FACTOR, np.uint64)])


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _blocks(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The one block of a filter of ``size`` blocks that a word uses, and its four bits there."""
    h = mix(hashes)
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (h & low)
    for shift in (6, 12, 18):
        bits |= one << ((h >> np.uint64(shift)) & low)
    return ((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32), bits


def _shard(letters: int) -> int:
    return min(letters, LONG)


def bloom_filters(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> dict[int, Broadcast]:
    """A broadcast blocked Bloom filter for the words of each length."""
    shard = F.least(F.length("word"), F.lit(LONG))
    counts = {r["shard"]: r["count"] for r in vocabulary.groupBy(shard.alias("shard")).count().collect()}
    share = min(1.0, filter_bytes / 8 * WORDS_PER_BLOCK / max(sum(counts.values()), 1))
    sizes = {s: int(n * share / WORDS_PER_BLOCK) + 1 for s, n in counts.items()}

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters, words in _by_length(batch["word"].to_pylist()):
                hashes = (_VALUES[_codes(words)] * _powers(letters)[:letters]).sum(axis=1, dtype=np.uint64)
                block, bits = _blocks(hashes, sizes[_shard(letters)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_shard(letters)] * len(words), pa.int32()), pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))],
                    ["shard", "block", "bits"],
                )

    def build(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(PART, np.uint64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy() % PART, rows["bits"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": [key[0]], "part": [key[1]], "blocks": [blocks.tobytes()]})

    parts = (
        vocabulary.select("word").mapInArrow(locate, "shard int, block bigint, bits bigint")
        .groupBy("shard", F.floor(F.col("block") / PART).alias("part"))
        .applyInPandas(build, "shard int, part bigint, blocks binary")
    )
    filters = {s: np.zeros(size, np.uint64) for s, size in sizes.items()}
    for row in parts.toLocalIterator():
        own = filters[row["shard"]][row["part"] * PART : (row["part"] + 1) * PART]
        own[:] = np.frombuffer(row["blocks"], np.uint64)[: len(own)]
    context = vocabulary.sparkSession.sparkContext
    return {s: context.broadcast(blocks) for s, blocks in filters.items()}


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    yield from groups.items()


def _holds(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block, bits = _blocks(hashes, len(blocks))
    return (blocks[block] & bits) == bits


def edits(words: list[str], same: np.ndarray | None, shorter: np.ndarray | None) -> Iterator[tuple[str, str]]:
    """Pairs of a word and an edit of it that a filter holds; all words have one length.

    Letters are deleted, or replaced by later ones in code-point order.  The
    other edits are found from the other word.  ``same`` and ``shorter`` are the filters for the lengths of the edits.
    """
    codes = _codes(words)
    letters = codes.shape[1]
    powers = _powers(letters)
    terms = _VALUES[codes] * powers[:letters]
    total = terms.sum(axis=1, dtype=np.uint64)
    before = np.zeros(len(words), np.uint64)
    for i in range(letters):
        if same is not None:
            hashes = (total - terms[:, i])[:, None] + _VALUES[LETTERS] * powers[i]
            at, letter = np.nonzero(LETTERS > codes[:, i : i + 1])
            held = _holds(same, hashes[at, letter])
            for w, c in zip(at[held], LETTERS[letter[held]]):
                yield words[w], words[w][:i] + chr(c) + words[w][i + 1 :]
        after = total - before - terms[:, i]
        if shorter is not None:
            # Of equal neighbours, only the first is deleted.
            first = codes[:, i] != codes[:, i - 1] if i else np.ones(len(words), bool)
            for w in np.flatnonzero(first & _holds(shorter, before + after * _INVERSE)):
                yield words[w], words[w][:i] + words[w][i + 1 :]
        before = before + terms[:, i]


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every two words of ``vocabulary`` (word, n) one letter apart, in both orders: word, near and near_n."""
    filters = bloom_filters(vocabulary, filter_bytes)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096, "word"):
            counts = dict(zip(batch["word"].to_pylist(), batch["n"].to_pylist()))
            for letters, words in _by_length(list(counts)):
                same, shorter = (filters.get(_shard(k)) for k in (letters, letters - 1))
                found = list(edits(words, same and same.value, shorter and shorter.value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in found], pa.string()), pa.array([counts[w] for w, _ in found], pa.int64()),
                     pa.array([e for _, e in found], pa.string())],
                    ["a", "a_n", "b"],
                )

    # Words of one length stand together, so that each task loads few filters.
    candidates = vocabulary.repartitionByRange(F.length("word"), "word").mapInArrow(probe, "a string, a_n bigint, b string")
    pairs = candidates.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    ))
    return pairs.select(both.alias("pair")).select("pair.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root for every row of word and form: the last word reached from form to form.

    Each round doubles the steps taken.  Forms must not lead in a circle.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if not moved.where("moved").head(1):
            return roots


def spelling_variants(
    docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Group the words of all texts with the more frequent spelling that they probably mean.

    Returns for every word of at least ``min_letters`` letters and ``min_count``
    occurrences: word, form, root, n, n_near and form_n.  Near words differ by one inserted, deleted or replaced letter.  ``form`` is
    the most frequent near word (of equally frequent ones the first in code-point order), if it occurs ``ratio`` times as often; root
    is where forms lead to in the end, or the word itself.  Null and empty texts have no
    words; repeated rows count each time; texts and words may have any length.  An empty table gives no rows.
    """
    vocabulary = count_words(docs, min_letters, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(vocabulary, filter_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
