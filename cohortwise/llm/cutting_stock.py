"""Packing token pieces into fixed-width sequences as a cutting-stock problem."""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cohortwise.llm.arrow_text import map_slices
from cohortwise.llm.word_cache import WordCache
from cohortwise.session import new_work_dir

#: Lengths are told apart in so many steps of the width, which bounds the linear program: finer steps
#: pad a little less (1 % at best), but its time grows with about the fourth power of their number.
STEPS = 128
#: New words that the library gets at a time; it takes longer for each word of long texts.
WORDS_AT_ONCE = 200
#: UTF-8 words of visible ASCII and U+00C0 to U+00FF, which all libraries classify and lower-case alike; special tokens have a "<".
COMMON = re.compile(rb"(?:[!-;=-~]|\xC3[\x80-\xBF])+").fullmatch
#: Pieces below a sixteenth of the width are bundled up to an eighth of it, and a bundle is planned as one piece.
SHORT, BUNDLE = 16, 8
#: The size of pieces that fill a sequence, apart from rests that nearly do.
FULL = STEPS + 1


class WordTokens:
    """A library tokenizer's ids of whole texts, put together from those of their words.

    It holds for tokenizers that drop white space, so that no id depends on the
    next word. New words go to the library many at a time, between special tokens.
    If the tokenizer lower-cases texts, cuts them by one pattern and marks the ends
    of what it has cut, words of common letters are cut here, and each distinct
    part goes to the library once, however many words have it.
    """

    def __init__(self, tokenizer: str, divider: str):
        self.library = Tokenizer.from_str(tokenizer)
        self.divider, self.divider_id = divider, self.library.token_to_id(divider)
        self.cache = WordCache(800_000)
        self.cutter = None
        match json.loads(tokenizer):
            case {"normalizer": {"normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}}, {"type": "Lowercase"}]},
                  "pre_tokenizer": {"pretokenizers": [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                                                      {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False} as letters]},
                  "model": {"type": "BPE", "end_of_word_suffix": str(suffix), "vocab": vocabulary}} as said if suffix:
                self.cutter = regex.compile(f"{pattern}|\n")
                steps = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, letters]}
                self.merges = Tokenizer.from_str(json.dumps({**said, "normalizer": None, "pre_tokenizer": steps}))
                self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
                self.is_last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def learn(self, texts: list[list[bytes]]) -> None:
        self.cache.make_room()
        new = list(filterfalse(self.cache.__contains__, set().union(*texts)))
        if self.cutter:
            common = list(filter(COMMON, new))
            self._learn_by_parts(common)
            new = list(set(new).difference(common)) if len(common) < len(new) else []
        special = [w for w in new if b"<|" in w]
        plain = [w for w in new if b"<|" not in w]
        self.cache.add(special, (np.array(self._ids(w.decode()), "<u4").tobytes() for w in special))
        for k in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[k: k + WORDS_AT_ONCE]
            ids = np.array(self._ids(self.divider.join([w.decode() for w in part])), "<u4")
            cuts = [0, *(np.flatnonzero(ids == self.divider_id) + 1).tolist(), len(ids) + 1]
            held = ids.tobytes()
            self.cache.add(part, (held[4 * a: 4 * (b - 1)] for a, b in zip(cuts, cuts[1:])))

    def _learn_by_parts(self, words: list[bytes]) -> None:
        """Learn words from their parts, which are words too: alone they have the same ids."""
        parts = self.cutter.findall(b"\n".join([*words, b""]).decode().lower())
        known = {p: self.cache.get(p.encode()) for p in set(parts)}
        new = [p for p, ids in known.items() if ids is None and p != "\n"]
        for k in range(0, len(new), WORDS_AT_ONCE):
            some = new[k: k + WORDS_AT_ONCE]
            ids = np.array(self.merges.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            cuts = [0, *(4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()]
            held = ids.tobytes()
            known.update(zip(some, (held[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        self.cache.add([p.encode() for p in new], map(known.__getitem__, new))
        ids = list(map(known.__getitem__, parts))
        ends = [k for k, p in enumerate(parts) if p == "\n"]
        self.cache.add(words, (ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip([0, *(k + 1 for k in ends)], ends)))

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        cut = [t.encode().split() for t in texts]
        self.learn(cut)
        return [b"".join(map(self.cache.__getitem__, words)) for words in cut]


def token_pieces(df: DataFrame, tokenizer: str, width: int, end_id: int, divider: str) -> DataFrame:
    """Cut each text's ids (and end_id after them) into pieces of `width` and a shorter rest.

    task and place number the pieces of one size (in STEPS) within a Spark task.
    Short pieces that follow each other form bundles: these share size and place,
    and `within` numbers the pieces of one.
    """
    def make():
        tokens = WordTokens(tokenizer, divider)
        task, seen = TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, bundle = [], []

            def add(pieces: list[tuple]) -> None:
                total = sum(p[2] for p in pieces)
                size = -(-total * STEPS // width) if total < width else FULL
                rows.extend((*p, size, seen[size], k) for k, p in enumerate(pieces))
                seen[size] += 1

            for k, ids in enumerate(tokens.encode(batch.column("text").fill_null("").to_pylist())):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, width):
                    piece = ids[4 * start: 4 * (start + width)]
                    row = (k, start, len(piece) // 4, zlib.crc32(piece), total)
                    if row[2] * SHORT >= width:
                        add([row])
                        continue
                    if bundle and (sum(p[2] for p in bundle) + row[2]) * BUNDLE > width:
                        add(bundle)
                        bundle = []
                    bundle.append(row)
            if bundle:
                add(bundle)
            of, *numbers = np.array(rows, np.int64).reshape(-1, 8).T
            names = ("start", "length", "ids_crc32", "doc_tokens", "size", "place", "within")
            return pa.record_batch({"id": batch.column("id").take(pa.array(of)), **dict(zip(names, map(pa.array, numbers))),
                                    "task": pa.array(np.full(len(of), task))})

        return cut

    kind = df.schema["id"].dataType.simpleString()
    return map_slices(df, make, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, size long, place long, within long, task long")


def best_patterns(prices: np.ndarray, sizes: np.ndarray, room: int) -> Iterator[tuple[float, np.ndarray]]:
    """For each size the most valuable multiset of sizes that holds it and fits in the room, the best first.

    One run of the knapsack's dynamic program serves them all.
    """
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(int(sizes[0]), room + 1):
        fits = np.searchsorted(sizes, space, "right")
        values = prices[:fits] + best[space - sizes[:fits]]
        k = int(values.argmax())
        best[space], last[space] = (values[k], k) if values[k] > best[space - 1] else (best[space - 1], -1)
    values = prices + best[room - sizes]
    for first in np.argsort(-values, kind="stable"):
        pattern, space = np.zeros(len(sizes)), room - sizes[first]
        pattern[first] = 1
        while space > 0:
            if last[space] < 0:
                space -= 1
            else:
                pattern[last[space]] += 1
                space -= sizes[last[space]]
        yield float(values[first]), pattern


def column_generation(sizes: np.ndarray, demand: np.ndarray, room: int, slack: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to cut each, to meet the demand with the fewest sequences.

    The linear program starts from patterns of a single size. Its dual prices
    give the patterns that would help most, which enter the basis, until no
    pattern is worth over 1 + slack or the sequences are that close to full: the
    result is then within that factor of the optimum.
    """
    columns = np.diag(np.floor(room / sizes))
    inverse = np.diag(1 / np.diag(columns))
    amounts = demand / np.diag(columns)
    least = demand @ sizes / room  # no plan has fewer sequences than the demand fills
    for _ in range(20 * len(sizes)):
        if amounts.sum() <= (1 + slack) * least:
            break
        entered = 0
        for value, pattern in best_patterns(np.maximum(inverse.sum(axis=0), 0), sizes, room):
            if value <= 1 + slack:
                break
            if inverse.sum(axis=0) @ pattern <= 1 + slack:
                continue  # an earlier one has changed the prices
            entered += 1
            change = inverse @ pattern
            possible = change > 1e-9
            ratio = np.full(len(sizes), np.inf)
            ratio[possible] = amounts[possible] / change[possible]
            leaves = int(ratio.argmin())
            amounts = np.maximum(amounts - ratio[leaves] * change, 0)
            amounts[leaves] = ratio[leaves]
            row = inverse[leaves] / change[leaves]
            inverse -= np.outer(change, row)
            inverse[leaves] = row
            columns[:, leaves] = pattern
        if not entered:
            break
    return columns, amounts


def fill(left: dict[int, int], room: int) -> Counter:
    """The largest size left, with the sizes that fill the rest of its sequence best."""
    first = max(left)
    rest, reach, steps = room - first, 1, []
    for size in sorted(left, reverse=True):
        for _ in range(min(left[size] - (size == first), rest // size)):
            steps.append((size, reach))
            reach |= reach << size & (2 << rest) - 1
    total, pattern = reach.bit_length() - 1, Counter([first])
    for size, without in reversed(steps):
        if not without >> total & 1:
            pattern[size] += 1
            total -= size
    return pattern


def cutting_plan(histogram: dict[int, int], room: int = STEPS) -> list[tuple[Counter, int]]:
    """Patterns of sizes and how many sequences follow each; together they use the histogram up.

    The linear program's amounts are rounded down; the remainder, at most a few
    sequences for each size, is filled one sequence at a time.
    """
    left = Counter({s: n for s, n in histogram.items() if n})
    if not left:
        return []
    sizes = np.array(sorted(left))
    columns, amounts = column_generation(sizes, np.array([left[s] for s in sizes], float), room)
    plan = []
    for pattern, amount in zip(columns.T, np.floor(amounts + 1e-6).astype(int)):
        counts = {int(s): int(n) for s, n in zip(sizes, pattern) if n}
        times = min([int(amount), *(left[s] // n for s, n in counts.items())])
        if times:
            plan.append((Counter(counts), times))
            left -= Counter({s: n * times for s, n in counts.items()})
    while left:
        pattern = fill(left, room)
        plan.append((pattern, 1))
        left -= pattern
    return plan


def pack(df: DataFrame, tokenizer: str, width: int = 2048, end_id: int = 1, divider: str = "<|startoftext|>",
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack texts into sequences of at most `width` tokens with little padding.

    tokenizer: the content of a tokenizer's JSON file, one that drops white space;
    end_id follows each text; divider: a special token. Short rests are joined into
    bundles before they are placed. Texts are cut at multiples of the width only, so no text is cut more often than it must be. Full pieces
    are sequences of their own; the shorter rests are combined after a plan that
    is made from their length histogram alone, and each takes the place in it that
    its rank among rests of its size gives.

    Returns one row per piece: id_col, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. A null or empty text is a piece of one end_id. Other
    columns are left out, so their names can't clash; repeated rows are packed as
    often as they occur. Pieces are kept in the shared folder of spark.checkpoint.dir.
    """
    spark = df.sparkSession
    at = f"{new_work_dir(spark, 'packing')}/pieces"
    token_pieces(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), tokenizer, width, end_id, divider).write.parquet(at)
    pieces = spark.read.parquet(at)
    rests = pieces.where(F.col("size") < FULL)
    starts = rests.where("within = 0")
    counts = starts.groupBy("size", "task").agg(F.count("*").alias("n"))
    before = counts.select("size", "task", (F.sum("n").over(Window.partitionBy("size").orderBy("task")) - F.col("n")).alias("before"))
    plan = cutting_plan({r["size"]: r["n"] for r in starts.groupBy("size").agg(F.count("*").alias("n")).collect()})

    places: dict[int, list[tuple[int, int, int]]] = {}  # by size: places in the pattern, times, the first sequence
    total = 0
    for pattern, times in plan:
        for size, n in pattern.items():
            places.setdefault(size, []).append((n, times, total))
        total += times
    table = {s: (np.array(p), np.cumsum([0, *(n * times for n, times, _ in p)])) for s, p in places.items()}

    def seat(batches):
        for batch in batches:
            sizes, ranks = batch.column("size").to_numpy(), batch.column("rank").to_numpy()
            sequence = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                of = sizes == size
                patterns, ends = table[int(size)]
                k = np.searchsorted(ends, ranks[of], "right") - 1
                sequence[of] = patterns[k, 2] + (ranks[of] - ends[k]) // patterns[k, 0]
            yield batch.append_column("sequence_id", pa.array(sequence))

    ranked = rests.join(before, ["size", "task"]).withColumn("rank", F.col("before") + F.col("place")).drop("before", "place", "task")
    seated = ranked.mapInArrow(seat, T.StructType([*ranked.schema, T.StructField("sequence_id", T.LongType())]))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank", "within")
    columns = [F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    full = (pieces.where(F.col("size") == FULL).withColumn("offset", F.lit(0).cast("long"))
            .withColumn("sequence_id", (F.col("task") + 1) * F.lit(1 << 40) + F.col("place")))
    return (seated.withColumn("offset", F.sum("length").over(order) - F.col("length")).select(columns)
            .unionByName(full.select(columns)))
