"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.batches import slices

#: Length of a hypervector.
DIMENSIONS = 512
#: Different letter sequences whose vectors are made at a time.
BOUND = 4096
#: Code points need 21 bits, so a sequence of three fits 64.
BITS = 21
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Every code point that is a letter, in its place; 0 for all others."""
    return np.array([code if chr(code).isalpha() else 0 for code in range(sys.maxunicode + 1)], np.int64)


class Encoder:
    """Turns texts into hypervectors.

    Each letter has a random vector of -1 and 1 of its own, made from the seed when the letter is first
    met.  A letter's place in a sequence of three is marked by a permutation (a
    rotation), the three are bound by multiplication, and a text is the sum of its sequences.
    """

    def __init__(self, seed: int):
        self.seed = seed
        self.row = np.full(sys.maxunicode + 1, -1, np.int32)
        self.vectors = np.empty((3, 0, DIMENSIONS), np.int8)

    def _rows(self, letters: np.ndarray) -> np.ndarray:
        new = np.unique(letters[self.row[letters] < 0])
        if len(new):
            drawn = [np.random.default_rng([self.seed, int(c)]).choice(np.array([-1, 1], np.int8), DIMENSIONS) for c in new]
            self.row[new] = np.arange(len(new)) + self.vectors.shape[1]
            rolled = np.stack([np.roll(drawn, places, axis=1) for places in (2, 1, 0)])
            self.vectors = np.concatenate([self.vectors, rolled], axis=1)
        return self.row[letters]

    def bundle(self, text: str | None) -> np.ndarray | None:
        """The hypervector of a whole text, words padded by blanks; None without letters."""
        codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
        s = _letters()[codes]
        s = s[np.r_[True, (s[1:] != 0) | (s[:-1] != 0)]]  # one blank between words
        if len(s) < 3:
            return None
        grams, counts = np.unique((s[:-2] << 2 * BITS) | (s[1:-1] << BITS) | s[2:], return_counts=True)
        total = np.zeros(DIMENSIONS)
        letter = (1 << BITS) - 1
        for begin in range(0, len(grams), BOUND):
            some = grams[begin : begin + BOUND]
            rows = [self._rows((some >> shift) & letter) for shift in (2 * BITS, BITS, 0)]
            bound = self.vectors[0][rows[0]] * self.vectors[1][rows[1]] * self.vectors[2][rows[2]]
            total += counts[begin : begin + BOUND].astype(np.float32) @ bound.astype(np.float32)
        return total


def learn_profiles(labelled: DataFrame, seed: int = 7) -> dict[str, np.ndarray]:
    """One prototype hypervector per language from all rows of ``text`` and ``lang``.

    Tasks add up the vectors of their texts, and Spark adds the tasks' sums, so
    one vector a language comes to the driver, however large the table.  Rows without text or language teach
    nothing.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(seed)
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                bundle = encoder.bundle(text)
                if bundle is not None:
                    totals[lang] = totals.get(lang, 0) + bundle
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS, pa.string()), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)],
                ["lang", "dimension", "value"],
            )

    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    rows = (
        usable.mapInArrow(add, "lang string, dimension int, value double")
        .groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
        .toPandas().sort_values("dimension")
    )
    return {lang: own["value"].to_numpy() for lang, own in rows.groupby("lang", sort=True)}


def identify_language(
    docs: DataFrame, profiles: dict[str, np.ndarray], seed: int = 7, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Compare every whole text with the languages' prototypes.

    Returns doc_id, the columns ``carry``, lang_pred and score, the cosine of the text's hypervector
    with the nearest prototype, cut to [0, 1].  Ties go to the first language by
    name.  Texts that are null, empty or without letters, and all texts if there
    are no profiles, get ``und`` with score 0.  Repeated rows each get a row.
    """
    names = sorted(profiles)
    prototypes = np.array([profiles[n] / max(np.linalg.norm(profiles[n]), 1e-9) for n in names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(seed)
        for batch in slices(batches):
            found, scores = [], []
            for text in batch["text"].to_pylist():
                bundle = encoder.bundle(text)
                if bundle is None or not names:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                cosines = prototypes @ bundle / max(float(np.linalg.norm(bundle)), 1e-9)
                best = int(np.argmax(cosines))
                found.append(names[best])
                scores.append(min(max(float(cosines[best]), 0.0), 1.0))
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in kept), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                [*kept, "lang_pred", "score"],
            )

    kept = ["doc_id", *carry]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *carry, *([] if "text" in carry else ["text"]))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(kept).schema)
    return rows.mapInArrow(compare, f"{kinds}, lang_pred string, score double")
