"""Similar documents and repeated passages against brute force."""

import numpy as np
import pytest

from contrail.llm import suffix_dedup
from contrail.llm.components import connected_components
from contrail.llm.similarity_join import Region, similarity_components
from contrail.llm.suffix_array import repeats, suffix_ranks
from contrail.llm.suffix_dedup import remove_repeats


@pytest.fixture(scope="module")
def texts(prose):
    base = prose(1, 300)
    words = base.split()
    near = [" ".join(words[:k] + [f"x{k}"] + words[k + 1 :]) for k in range(5, 280, 30)]
    passage = prose(2, 60)
    sharing = [f"{prose(k, 80)} {passage} {prose(k + 50, 40)}" for k in range(10, 16)]
    odd = [None, "", "  \n", "One", "one", "é" * 120, "ab" * 200, "one two three four", base.upper(), base, base]
    return [base, *near, *sharing, *odd, " ".join(words[:220])]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_brute_force(documents, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_components(documents(texts)).collect()}
    assert rows == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def without_repeats(texts):
    """What stays of each text, comparing all strings of 100 bytes."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = True
            seen.add(string)
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g))
    return expected


def test_repeated_passages_match_brute_force(documents, texts):
    rows = remove_repeats(documents(texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == without_repeats(texts)


def test_a_passage_in_very_many_documents(documents, prose, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "FREQUENT", 20)
    monkeypatch.setattr(suffix_dedup, "COMPARED_PIECES", 500)
    footer = prose(1, 30)
    texts = [f"{prose(k, 12)} {footer} {prose(k % 90 + 1000, 12)}" for k in range(2, 400)]
    rows = remove_repeats(documents(texts).repartition(7)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == without_repeats(texts)


def test_repeated_rows_stay_whole(documents, prose):
    texts = [prose(1, 60), prose(2, 60), f"{prose(3, 40)} {prose(1, 60)}"]
    once = {r.doc_id: bytes(r.kept) for r in remove_repeats(documents(texts)).collect()}
    for partitions in (1, 3):
        twice = documents(texts).union(documents(texts)).repartition(partitions)
        rows = remove_repeats(twice).collect()
        assert len(rows) == 6 and {(r.doc_id, bytes(r.kept)) for r in rows} == set(once.items())


def test_empty_tables(documents):
    assert similarity_components(documents([])).count() == 0
    assert remove_repeats(documents([])).count() == 0


def test_suffix_ranks_match_sorting():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_ranks(text).tolist() == np.array(order, int).argsort().tolist()
    assert repeats(np.array([1, 2, 1, 2, 1]), np.arange(4), 2).tolist() == [2, 3]


def test_regions_divided_by_pivots_lose_no_link():
    rng = np.random.default_rng(1)
    centres = [rng.choice(5000, 60, replace=False) for _ in range(40)]
    sets = []
    for centre in centres:
        for _ in range(15):
            changed = centre.copy()
            changed[rng.choice(60, 5, replace=False)] = rng.integers(5000, 9000, 5)
            sets.append(np.unique(changed).astype(np.uint64))
    divided, direct = Region(sets), Region(sets)
    divided.join(np.arange(len(sets)))
    direct.compare(np.arange(len(sets)))
    assert [divided.find(i) for i in range(len(sets))] == [direct.find(i) for i in range(len(sets))]


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (101, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 120), 100)}
