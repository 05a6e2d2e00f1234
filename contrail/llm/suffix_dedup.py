"""Removing long passages that repeat anywhere in a corpus, exact to the byte.

Every string of 100 bytes that also starts earlier is found with suffix arrays
that the difference-cover algorithm builds.  To spread them over a cluster, texts are
cut into pieces by content: all 100-byte strings with the same smallest inner hash,
their anchor, belong to pieces of the same name, wherever they occur.  Pieces that
are equal as a whole need no sorting; only different pieces of one name do.  Where a passage
is in very many documents, the pieces at its ends have one name and all differ; they are
divided into single strings, which are equal as a whole or not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.batches import slices
from contrail.llm.shingles import byte_sums, mix, span_hashes
from contrail.llm.suffix_array import LONGEST, repeats

#: Length in bytes of the strings that count as repeated.
LENGTH = 100
#: Bytes that are hashed for an anchor.
ANCHOR = 24
#: A name of more different pieces is divided into single strings.
FREQUENT = 2_000
#: Texts are cut in segments of so many bytes, to bound memory.
SEGMENT = 1 << 19
#: Bytes of pieces whose suffixes are sorted together.
SORTED_BYTES = 400_000
#: What a single string takes there.
STRING_BYTES = 50
#: Pieces that are compared with each other before they leave their task.
COMPARED_PIECES = 200_000

_PIECES = "doc_id bigint, name bigint, content bigint, place bigint, repeated boolean"


def cut(data: np.ndarray, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into pieces by content; ``data`` has up to ``SEGMENT + LENGTH`` bytes.

    A piece is a run of neighbouring string starts that share an anchor: the
    leftmost of the smallest hashes inside each string.  Equal strings have equal
    anchors in equal places.  Returns the first start, the number of starts, the name (hash of the
    anchor) and a hash of the content, for each piece.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return none, none, none, none
    sums = byte_sums(data)
    at = np.arange(len(data) - anchor + 1)
    hashes = span_hashes(sums, at, at + anchor)
    low = np.uint64((1 << 24) - 1)
    least = (hashes & ~low) | at.astype(np.uint64)
    width, left = 1, LENGTH - anchor + 1
    while width * 2 <= left:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[left - width : left - width + n])
    anchors = (least & low).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    counts = np.diff(np.append(starts, n))
    content = mix(span_hashes(sums, starts, starts + counts + LENGTH - 1) + counts.astype(np.uint64))
    return starts, counts, hashes[anchors[starts]].view(np.int64), content.view(np.int64)


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pieces of the texts.  ``place`` packs a piece's first start and number of starts.

    Pieces are compared within the task first, see ``_mark_repeated``.
    """
    rows: list[tuple[np.ndarray, ...]] = []
    held = 0
    for batch in slices(batches):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            for begin in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT):
                starts, counts, names, contents = cut(data[begin : begin + SEGMENT + LENGTH - 1], ANCHOR)
                rows.append((np.full(len(starts), doc_id, np.int64), names, contents, (starts + begin) << 8 | counts))
                held += len(starts)
        if held > COMPARED_PIECES:
            yield _mark_repeated(rows)
            rows, held = [], 0
    if held:
        yield _mark_repeated(rows)


def _mark_repeated(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Pieces that equal an earlier one are marked as repeated at once and get a name of their own.

    So a passage in very many documents doesn't send them all to one task.  A
    piece with the same id and place is the same one, from a repeated row.
    """
    ids, names, contents, places = (np.concatenate(column) for column in zip(*rows))
    order = np.lexsort((places, ids, contents, names))

    def again(column: np.ndarray) -> np.ndarray:
        return column[order][1:] == column[order][:-1]

    same = again(names) & again(contents)
    # A repeated row follows its own piece, which may be an earlier document's copy or the first.
    heads = np.flatnonzero(np.r_[True, ~same])
    first = np.repeat(order[heads], np.diff(np.append(heads, len(order))))[1:]
    same &= (ids[order][1:] != ids[first]) | (places[order][1:] != places[first])
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = True
    names[repeated] = mix((ids[repeated] ^ (places[repeated] << 20)).view(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (ids, names, contents, places, repeated)],
        ["doc_id", "name", "content", "place", "repeated"],
    )


def _slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces asked for.  Pieces of frequent names come as single strings, without bytes."""
    strings: list[tuple[np.ndarray, ...]] = []
    held = 0
    for batch in slices(batches):
        ids, names, places, pieces = [], [], [], []
        for doc_id, text, asked in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "asked"))):
            data = (text or "").encode("utf-8", "replace") if asked else b""
            for piece in asked or ():
                start, count = piece["place"] >> 8, piece["place"] & 255
                own = data[start : start + count + LENGTH - 1]
                if piece["frequent"]:
                    starts, _, hashes, _ = cut(np.frombuffer(own, np.uint8), LENGTH)
                    n = len(starts)
                    strings.append((np.full(n, doc_id), hashes, np.full(n, piece["name"]), (starts + start) << 8 | 1))
                    held += n
                else:
                    ids.append(doc_id)
                    names.append(piece["name"])
                    places.append(piece["place"])
                    pieces.append(own)
        yield _sliced(pa.array(ids, pa.int64()), pa.array(names, pa.int64()), pa.array(places, pa.int64()), pieces=pieces)
        if held > COMPARED_PIECES:
            yield _sliced(*_mark_repeated(strings).select(["doc_id", "name", "place", "content", "repeated"]))
            strings, held = [], 0
    if held:
        yield _sliced(*_mark_repeated(strings).select(["doc_id", "name", "place", "content", "repeated"]))


def _sliced(ids: pa.Array, names: pa.Array, places: pa.Array, contents: pa.Array | None = None,
            repeated: pa.Array | None = None, pieces: list[bytes] | None = None) -> pa.RecordBatch:
    n = len(ids)
    return pa.RecordBatch.from_arrays(
        [ids, names, places, pa.nulls(n, pa.int64()) if contents is None else contents,
         pa.array([False] * n, pa.bool_()) if repeated is None else repeated,
         pa.nulls(n, pa.binary()) if pieces is None else pa.array(pieces, pa.binary())],
        ["doc_id", "name", "place", "content", "repeated", "piece"],
    )


def _sort_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """The starts of repeated strings in all pieces of some names, as places."""
    # Pieces of repeated rows are the same piece.
    rows = rows.sort_values(["name", "content", "doc_id", "place"]).drop_duplicates(["doc_id", "place"])
    single = rows["piece"].isna()
    strings, rows = rows[single], rows[~single]
    found = [strings.loc[strings["repeated"] | strings.duplicated(["name", "content"]), ["doc_id", "place"]]]
    # Pieces of a name stay together: a name has at most FREQUENT, so they fit the sorter.
    ends = np.cumsum(rows["piece"].map(len).to_numpy(np.int64) + 1)
    names = rows["name"].to_numpy()
    last = np.append(names[1:] != names[:-1], True)
    begin = 0
    while begin < len(rows):
        base = ends[begin - 1] if begin else 0
        end = int(begin + np.flatnonzero(last[begin:] & (ends[begin:] - base < LONGEST))[-1]) + 1
        found.append(_sort_some(rows.iloc[begin:end]))
        begin = end
    return pd.concat(found)


def _sort_some(rows: pd.DataFrame) -> pd.DataFrame:
    pieces = rows["piece"].tolist()
    ids, places = rows["doc_id"].to_numpy(), rows["place"].to_numpy()
    counts = places & 255
    # Letter 0 ends every piece; bytes count from 1.
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(p) + 1 for p in pieces])
    text[ends - 1] = 0
    offsets = ends - np.array([len(p) + 1 for p in pieces])
    owner = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + within
    again = np.searchsorted(starts, repeats(text, starts, LENGTH))
    # Runs of neighbouring starts.
    piece, at = owner[again], within[again] + (places[owner[again]] >> 8)
    head = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(piece) != 0)]) if len(at) else np.empty(0, np.int64)
    runs = np.diff(np.append(head, len(at)))
    return pd.DataFrame({"doc_id": ids[piece[head]], "place": at[head] << 8 | runs})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        columns: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, sorted_out, whole in zip(*(batch[c].to_pylist() for c in ("text", "found", "repeated"))):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            places = np.array((sorted_out or []) + (whole or []), np.int64)
            starts = places >> 8
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, np.minimum(starts, len(data)), 1)
            np.add.at(change, np.minimum(starts + (places & 255) + LENGTH - 1, len(data)), -1)
            gone = np.cumsum(change[:-1]) > 0
            columns["n_bytes"].append(len(data))
            columns["n_removed"].append(int(gone.sum()))
            columns["n_spans"].append(int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum()))
            columns["kept"].append(data[~gone].tobytes())
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        others = [n for n in batch.schema.names if n not in ("text", "found", "repeated")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[n] for n in others), *(pa.array(v, t) for v, t in zip(columns.values(), types))],
            [*others, *columns],
        )


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte of a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same one.
    Strings are judged on the input, not on what is left, and never cross
    documents.  Returns doc_id, the columns ``carry``, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept, the remaining bytes.  Null and short texts lose nothing; texts may have any length.  Rows
    without an id have no place in the order: they stay whole, and nothing is
    removed for their sake.  Repeated rows count as one document, and each gets its result; rows of one
    id should not differ in text.  An empty table gives no rows.  ``kept`` may begin or end inside a character.
    """
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    pieces = texts.mapInArrow(_cut_texts, _PIECES).repartition("name")
    named, alike = Window.partitionBy("name"), Window.partitionBy("name", "content")
    first = F.min(F.struct("doc_id", "place")).over(alike) == F.struct("doc_id", "place")
    judged = (
        pieces.withColumn("first", first)
        .withColumn("variants", F.sum(F.col("first").cast("long")).over(named))
        .where(F.col("repeated") | ~F.col("first") | (F.col("variants") > 1))
    )
    whole = F.col("repeated") | ~F.col("first")
    frequent = F.col("variants") > FREQUENT
    starts = F.col("place") % 256
    # One row per document that has pieces to remove or to sort; read twice below.
    marked = judged.groupBy("doc_id").agg(
        F.collect_list(F.when(whole, F.col("place"))).alias("repeated"),
        F.collect_list(F.when(~whole, F.struct("name", "place", frequent.alias("frequent")))).alias("asked"),
        F.sum(F.when(whole, 0).when(frequent, starts * STRING_BYTES).otherwise(starts + LENGTH)).alias("bytes"),
    ).checkpoint()

    groups = (marked.agg(F.sum("bytes")).first()[0] or 0) // SORTED_BYTES + 1
    # Texts are dealt once.  Both joins read them, so neither may filter or pick columns before that.
    dealt = docs.select("doc_id", *carry, "text").repartition("doc_id")
    found = (
        dealt.join(marked.select("doc_id", "asked"), "doc_id", "left")
        .mapInArrow(_slice_texts, "doc_id bigint, name bigint, place bigint, content bigint, repeated boolean, piece binary")
        .groupBy(F.pmod(F.xxhash64("name"), F.lit(groups)))
        .applyInPandas(_sort_pieces, "doc_id bigint, place bigint")
        .groupBy("doc_id").agg(F.collect_list("place").alias("found"))
    )
    removed = marked.select("doc_id", "repeated").join(found, "doc_id", "left")
    rows = dealt.join(removed, "doc_id", "left")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select("doc_id", *carry).schema)
    return rows.mapInArrow(_remove, f"{kinds}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
