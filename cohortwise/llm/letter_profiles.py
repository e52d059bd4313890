"""Language identification with hyperdimensional profiles of letter triples.

Every letter has a random vector of +1 and -1. A triple of letters is the product
of its letters' vectors, rotated by their place in it; a text is the sum of its
triples, and a language the sum of its texts. A text's language is the one whose
vector has the smallest angle to the text's.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrow_text import map_slices, mix

#: Components of a vector. A multiple of 64.
SIZE = 1024
#: Triples and texts that are summed in one matrix product.
TRIPLES_AT_ONCE, TEXTS_AT_ONCE = 8192, 512
#: Letters that are looked at together. A longer text is cut, and each cut counts as a space.
PIECE = 1 << 20
#: Every text is compared with every language, so there can't be more than this.
MOST_LANGUAGES = 10_000
UNKNOWN = "und"
_SIGNS = 1 - 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray, place: int) -> np.ndarray:
    """The letters' vectors, rotated by `place` words of 64 components, as bits."""
    lanes = np.roll(np.arange(SIZE // 64, dtype=np.uint64), place)
    return mix(letters.astype(np.uint64)[:, None] * np.uint64(SIZE) + lanes)


def signs(bits: np.ndarray) -> np.ndarray:
    """Vectors of +1 and -1 from bits. A product of signs is an exclusive or of bits."""
    return _SIGNS[np.ascontiguousarray(bits).view(np.uint8)].reshape(len(bits), SIZE)


def triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each triple's text, its three letters, and whether each text has a letter.

    Letters are lower-cased. What stands between words counts as one space, and so do a text's ends.
    """
    low = [f" {text.lower()} " if text else "  " for text in texts]
    ends = np.cumsum([len(t) for t in low])
    points = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[:1] = kept[ends - 1] = True
    at = np.flatnonzero(kept)
    letter, points = letter[at], np.where(letter, points, 32)[at].astype(np.int32)
    counts = np.diff(np.searchsorted(at, ends), prepend=0)
    owner = np.repeat(np.arange(len(low)), counts)
    middle = np.flatnonzero(letter[1:-1])
    before = np.where(owner[middle] == owner[middle + 1], points[middle], 32)
    return owner[middle + 1], np.stack([before, points[middle + 1], points[middle + 2]]), np.bincount(owner[letter], minlength=len(low)) > 0


def _numbered(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all below limit, and each value's place among them. A table of them all is faster than sorting where it is short."""
    if limit > 4 * len(values) + (1 << 20):
        return np.unique(values, return_inverse=True)
    seen = np.zeros(limit, bool)
    seen[values] = True
    return np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[values]


def summed_triples(owner: np.ndarray, letters: np.ndarray, n: int) -> np.ndarray:
    """The sum of the vectors of each owner's triples, for owners 0 to n - 1."""
    alphabet, index = _numbered(letters.ravel(), 0x110000)
    base = len(alphabet)
    a, b, c = index.reshape(3, -1).astype(np.int64)
    distinct, which = _numbered((a * base + b) * base + c, max(base, 1) ** 3)
    places = np.stack([distinct // base ** 2, distinct // max(base, 1) % base, distinct % base]) if base else np.zeros((3, 0), np.int64)
    lanes = [letter_vectors(alphabet, place) for place in range(3)]
    out = np.zeros((n, SIZE), np.float32)
    for first in range(0, len(distinct), TRIPLES_AT_ONCE):
        block = places[:, first: first + TRIPLES_AT_ONCE]
        vectors = signs(lanes[0][block[0]] ^ lanes[1][block[1]] ^ lanes[2][block[2]])
        here = slice(None) if len(distinct) <= TRIPLES_AT_ONCE else (which >= first) & (which < first + len(vectors))
        counts = np.bincount(owner[here] * len(vectors) + which[here] - first, minlength=n * len(vectors))
        out += counts.reshape(n, -1).astype(np.float32) @ vectors
    return out


def text_vectors(texts: list[str | None], owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the triples of each owner's texts, and whether it has a letter, for owners 0 to n - 1."""
    pieces = [(text[k: k + PIECE], of) for text, of in zip(texts, owner.tolist()) if text for k in range(0, len(text), PIECE)]
    out, has_letter, first = np.zeros((n, SIZE), np.float32), np.zeros(n, bool), 0
    ends = np.cumsum([len(text) for text, _ in pieces])
    while first < len(pieces):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PIECE, "right")))
        some, owners = zip(*pieces[first: last])
        which, letters, found = triples(some)
        out += summed_triples(np.array(owners)[which], letters, n)
        has_letter[np.array(owners)[found]] = True
        first = last
    return out, has_letter


def _in_parts(batch: pa.RecordBatch, each: Callable[[pa.RecordBatch], pa.RecordBatch]) -> pa.RecordBatch:
    parts = [each(batch.slice(k, TEXTS_AT_ONCE)) for k in range(0, max(batch.num_rows, 1), TEXTS_AT_ONCE)]
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if sum(p.num_rows for p in parts) else parts[0]


def _profiles_of_slices() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch.column("language").dictionary_encode()
        sums, has_letter = text_vectors(batch.column("text").to_pylist(), languages.indices.to_numpy(), len(languages.dictionary))
        taught = np.flatnonzero(has_letter)
        return pa.RecordBatch.from_arrays([languages.dictionary.take(pa.array(taught)), pa.array(list(sums[taught]), pa.list_(pa.float32()))], ["language", "profile"])

    return lambda batch: _in_parts(batch, each)


def learn(docs: DataFrame, language: str | Column = "lang") -> dict[str, np.ndarray]:
    """The vector of each language, from all texts whose language isn't null.

    Texts without a letter teach nothing. Only one vector a language reaches Spark's
    driver; more than MOST_LANGUAGES are an error.
    """
    known = docs.select("text", (F.col(language) if isinstance(language, str) else language).cast("string").alias("language")).where("language is not null")
    parts = map_slices(known, _profiles_of_slices, "language string, profile array<float>")
    sums = parts.select("language", F.posexplode("profile").alias("place", "value")).groupBy("language", "place").agg(F.sum(F.col("value").cast("double")).alias("value"))
    profiles = sums.groupBy("language").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x.value).alias("profile"))
    rows = profiles.limit(MOST_LANGUAGES + 1).collect()
    if len(rows) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    return {r.language: np.array(r.profile) for r in sorted(rows)}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id") -> DataFrame:
    """id_col, lang_pred and score: each text's nearest language and the cosine between them, 0 if negative.

    Null texts and texts without a letter are `und` with a score of 0, as are all if
    no language is known. Of equally near languages the first by name is taken.
    """
    names = np.array([*profiles, UNKNOWN], object)
    lengths = [np.linalg.norm(p) or 1.0 for p in profiles.values()]
    known = np.array([p / n for p, n in zip(profiles.values(), lengths)], np.float32).reshape(-1, SIZE)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors, has_letter = text_vectors(batch.column("text").to_pylist(), np.arange(batch.num_rows), batch.num_rows)
            cosines = vectors @ shared.value.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            cosines = np.c_[cosines, np.full(len(cosines), -2)]
            best = np.where(has_letter, cosines.argmax(1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
            return pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(names[best], pa.string()), pa.array(score)], [id_col, "lang_pred", "score"])

        return lambda batch: _in_parts(batch, each)

    rows = docs.select(id_col, "text")
    return map_slices(rows, make, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
