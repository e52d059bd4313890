"""Language profiles on made-up languages, and the sums of letter triples against a direct count."""

import random
from collections import Counter

import numpy as np
import pytest

from cohortwise.llm import letter_profiles as lp

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "se"], "bb": ["strö", "ngel", "pf", "und", "ei"], "cc": ["日本", "語の", "学", "生は", "い"]}


def text_in(rng, language, n):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(k, text_in(rng, language, rng.randint(3, 60)), language if k % 3 else None) for k in range(300) for language in [sorted(SYLLABLES)[k % 7 % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    profiles = lp.learn(docs)
    assert list(profiles) == ["aa", "bb", "cc"]
    found = {r.doc_id: (r.lang_pred, r.score) for r in lp.identify(docs, profiles).collect()}
    assert len(found) == len(rows)
    assert all(found[k][0] == sorted(SYLLABLES)[k % 7 % 3] and 0.2 < found[k][1] <= 1 for k in range(300))


def test_odd_texts(spark, odd_documents, no_documents):
    """Texts without letters are unknown; clashing columns and repeated rows do no harm."""
    profiles = lp.learn(odd_documents, "id")
    assert set(profiles) == {"x", "y"}
    rows = lp.identify(odd_documents, profiles).collect()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for r in rows:
        has_letter = any(c.isalpha() for c in texts[r.doc_id] or "")
        assert (r.lang_pred in profiles) == has_letter and (r.lang_pred == "und") == (not has_letter)
    assert lp.learn(no_documents, "id") == {} and not lp.identify(no_documents, profiles).collect()
    assert {(r.lang_pred, r.score) for r in lp.identify(odd_documents, {}).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_vectors_are_sums_of_triples(monkeypatch, piece):
    monkeypatch.setattr(lp, "PIECE", piece)
    monkeypatch.setattr(lp, "TRIPLES_AT_ONCE", 5)
    texts = ["Ab, c-dé!", None, "", "42", "x", "the Cat sat", "the dog"]
    got, has_letter = lp.text_vectors(texts, np.array([0, 1, 2, 3, 4, 5, 5]), 6)
    want = np.zeros_like(got)
    for text, owner in zip(texts, [0, 1, 2, 3, 4, 5, 5]):
        for k in range(0, len(text or ""), piece):
            words = "".join(c if c.isalpha() else " " for c in text[k: k + piece].lower()).split()
            triples = Counter(w[i: i + 3] for w in (f" {w} " for w in words) for i in range(len(w) - 2))
            for triple, n in triples.items():
                bits = np.bitwise_xor.reduce([lp.letter_vectors(np.array([ord(c)]), place) for place, c in enumerate(triple)])
                want[owner] += n * lp.signs(bits)[0]
    assert (got == want).all() and has_letter.tolist() == [True, False, False, False, True, True]
