"""Token counts of a byte-level BPE vocabulary by merging whole arrays of words at once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrow_text import map_slices
from cohortwise.llm.word_cache import WordCache

#: Unicode's white space; Python's own \s takes four control characters more.
WHITE = r"\t-\r \x85\xa0  -     　"
#: White space and what follows it up to the next white space: no token crosses these bounds.
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: The byte-level vocabularies' split into words.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The visible letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class RankedMerges:
    """A tokenizer file's merge ranks, applied to many words in step.

    Words lie end to end in one array of symbols. Each round finds every word's
    lowest-ranked neighbouring pair and merges all its occurrences in that word;
    words without a pair left are counted and taken out.
    """

    def __init__(self, tokenizer: str):
        said = json.loads(tokenizer)
        vocabulary = said["model"]["vocab"]
        if said["normalizer"] or said["pre_tokenizer"]["type"] != "ByteLevel" or said["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in said["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.added = [t["content"] for t in said["added_tokens"]]
        self.letters = np.array([vocabulary[x] for x in byte_letters()], np.int64)
        self.size = max(vocabulary.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in said["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_MERGE)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols of each non-empty word survive all merges."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.ones(len(pieces), np.int64)
        symbols = self.letters[np.frombuffer(b"".join(pieces), np.uint8)]
        owners = np.arange(len(pieces))
        ranks = np.append(self._rank(symbols[:-1], symbols[1:]), NO_MERGE) if len(symbols) else symbols
        ranks[np.cumsum(lengths) - 1] = NO_MERGE  # a word's last symbol has no right neighbour
        while len(owners):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest < NO_MERGE
            counts[owners[~going]] = lengths[~going]
            if not going.all():
                stays = np.repeat(going, lengths)
                symbols, ranks = symbols[stays], ranks[stays]
                owners, lengths, lowest = owners[going], lengths[going], lowest[going]
                if not len(owners):
                    break
                starts = np.cumsum(lengths) - lengths
            hits = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # of overlapping occurrences, as in "aaa", every other one merges, from the left
            begins = np.append(True, np.diff(hits) > 1)
            run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            last = ranks[hits + 1] == NO_MERGE
            left = np.ones(len(symbols), bool)
            left[hits + 1] = False
            ends = np.zeros(len(symbols), bool)
            ends[np.cumsum(lengths) - 1] = True
            ends[hits] = ends[hits + 1] & last
            lengths = lengths - np.add.reduceat(~left, starts)
            moved = (np.cumsum(left) - 1)[hits]
            symbols, ranks, ends = symbols[left], ranks[left], ends[left]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            changed = changed[~ends[changed]]
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
            ranks[ends] = NO_MERGE
        return counts


def _chunks(text: str, added: list[str]) -> Iterator[str]:
    """Parts of a text whose tokens don't depend on each other; added tokens stand alone."""
    if found := next((t for t in added if t in text), None):
        for k, part in enumerate(text.split(found)):
            if k:
                yield found
            yield from _chunks(part, added)
    else:
        yield from CHUNK.findall(text)


def token_counts(df: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each text's tokens with a byte-level BPE tokenizer.

    tokenizer: the content of its JSON file. An added token's string in a text
    counts as that token. Returns one row per input row: id_col, n_bytes,
    n_tokens and over_limit (more than `limit` tokens). A null or empty text has
    no tokens. Other columns are left out, so their names can't clash; null and
    repeated ids pass through.
    """
    def make():
        merges = RankedMerges(tokenizer)
        cache = WordCache()

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").fill_null("").to_pylist()
            cut = [list(_chunks(t, merges.added)) for t in texts]
            cache.make_room()
            if new := list({c for chunks in cut for c in chunks if c not in cache}):
                pieces = [[c] if c in merges.added else WORD.findall(c) for c in new]
                known = {p: k for k, p in enumerate(dict.fromkeys(p for ps in pieces for p in ps))}
                counts = merges.count([p.encode() for p in known]).tolist()
                for t in merges.added:
                    if t in known:
                        counts[known[t]] = 1
                cache.add(new, (sum([counts[known[p]] for p in ps]) for ps in pieces))
            tokens = np.array([sum(map(cache.__getitem__, chunks)) for chunks in cut], np.int64)
            return pa.record_batch({"id": batch.column("id"), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                                    "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)})

        return count

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, make, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)
