"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import numpy as np

from contrail.llm.spelling import count_words, near_words, spelling_variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    lower = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    rows = {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        rows[word] = (form, n, len(others), counts.get(form))
    result = {}
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        result[word] = (form, root, *rest)
    return result


def test_variants_match_comparing_all_pairs(documents):
    rng = random.Random(7)
    # Invented words with letters lost, added and changed.
    bases = ["".join(rng.choices("abcdéÿÀ", k=rng.randint(6, 12))) for _ in range(12)]
    words = []
    for base in bases:
        forms = [base]
        for _ in range(25):
            word = rng.choice(forms)
            i = rng.randrange(len(word))
            forms.append(rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abcdé") + word[i:], word[:i] + "x" + word[i + 1 :]]))
        for word, times in zip(forms, [300, 30, 25, *[3] * 10, *[2] * 12, 1]):
            words += [word] * times
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)]
    texts += [None, "", "1234 ... ß", "ABCDEFGH, abcdefgh; ÀBCDEFG àbcdefg", "z" * 3000 + " " + "z" * 2999, "z" * 3000 + " " + "z" * 2999]
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(documents(texts)).collect()}
    assert rows == expected(texts)
    assert any(form and root != form for form, root, *_ in rows.values())


def test_overfull_filters_change_nothing(documents):
    rng = np.random.default_rng(3)
    texts = [" ".join("".join(rng.choice(list("ab"), 9)) for _ in range(400)) for _ in range(3)]
    vocabulary = count_words(documents(texts), 7, 1)
    full, tiny = ({tuple(r) for r in near_words(vocabulary, size).collect()} for size in (1 << 30, 16))
    assert full == tiny
    assert len(full) > 1000


def test_empty_tables(documents):
    assert spelling_variants(documents([])).count() == 0
    assert spelling_variants(documents([None, "short words only"])).count() == 0
