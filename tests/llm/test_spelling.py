"""Spelling variants against a version that compares all pairs of made-up words."""

import random
import re
from collections import Counter

import pytest

from cohortwise.llm.spelling_variants import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def variants_of(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    rows = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        rows[w] = (best if best and counts[best] >= 5 * n else None, n, len(near))
    out = {}
    for w, (form, n, near) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        out[w] = (form, root, n, near, form and counts[form])
    return out


def found(docs):
    rows = spelling_variants(docs).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_all_pairs_of_random_words(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randint(6, 9))) for _ in range(150)]
    words += ["x" * n for n in (40, 41, 43)] + ["Straßenbahn", "strassenbahn", "straßenbahnen", "Straenbahn"]
    for w in list(words[:60]):
        k = rng.randrange(len(w))
        words.append(w[:k] + rng.choice(["", "c", w[k] * 2]) + w[k + 1:])
    text = [w for w in words for _ in range(int(5 * 3 ** rng.randint(0, 6)) - 1)]
    rng.shuffle(text)
    texts = [rng.choice([" ", "-", "7", "\n"]).join(text[k: k + 500]) for k in range(0, len(text), 500)]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, n long").repartition(4)
    want = variants_of(texts)
    assert sum(form is not None for form, *_ in want.values()) > 20
    assert found(docs) == want


def test_odd_texts(spark, odd_documents, no_documents):
    texts = [r.text for r in odd_documents.collect()]
    assert found(odd_documents) == variants_of(texts)
    assert found(no_documents) == {}
    with pytest.raises(ValueError):
        spelling_variants(no_documents, least_length=5)
