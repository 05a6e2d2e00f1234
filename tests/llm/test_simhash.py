"""SimHash groups against brute force."""

import random

import numpy as np
import xxhash

from contrail.llm import simhash


def print_of(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The first place of each one's group, comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_match_brute_force(documents, prose):
    base = prose(1, 400).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 400, 25)]
    odd = [None, "", " \n", "One", "one", "two words", "É é É é", "a a a a", " ".join(base).upper(), "very long " * 50_000]
    texts = [" ".join(base), *near, *odd, *(prose(k, 30) for k in range(60)), prose(5, 30)]
    prints = [print_of(t) for t in texts]
    rows = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(documents(texts)).collect()}
    assert rows == {i: (p, g) for i, (p, g) in enumerate(zip(prints, components(prints)))}


def test_links_across_tiles_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(4)
    # All share a quarter; many are within three bits of others with more or fewer ones.
    prints = {0, 1}
    while len(prints) < 400:
        changed = rng.choice(sorted(prints))
        for _ in range(rng.choice([1, 2, 3, 4, 5])):
            changed ^= 1 << rng.randrange(46)
        prints.add(changed)
    prints = sorted(prints)
    rng.shuffle(prints)
    table = spark.createDataFrame(list(enumerate(prints)), "id bigint, fingerprint bigint")
    parent = list(range(len(prints)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in simhash.similar_fingerprints(table).collect():
        assert bin(prints[r.a] ^ prints[r.b]).count("1") < 64
        a, b = find(r.a), find(r.b)
        parent[max(a, b)] = min(a, b)
    assert [find(i) for i in range(len(prints))] == components(prints)


def test_a_tile_of_similar_fingerprints_is_one_group():
    near = np.array([1 << (i % 60) for i in range(600)], np.uint64)
    assert set(simhash.groups_within(near)) == {0}


def test_repeated_rows_rows_without_id_and_empty_tables(spark, documents, prose):
    text = prose(3, 50)
    rows = [(4, text), (4, text), (None, text), (None, "alone here"), (9, text)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (-1, 4), (4, 4), (4, 4), (9, 4)]
    assert simhash.near_duplicates(documents([])).count() == 0
