"""Text probabilities from a probabilistic suffix tree over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrow_text import mix, running_sums, slices, span_hash, words
from cohortwise.llm.stored import StepTable

#: How much weight the shorter context keeps; each context takes what serves it best.
SHARES = (0.3, 0.8)
#: Gain in nats over the shorter context that a context must show, in all and for each time it was seen.
LEAST_GAIN, LEAST_EACH = 2.0, 0.05
BLOCK_BYTES, SLICE = 8 << 20, 1 << 18
#: Counts that one task adds up at once, on average.
SUMMED = 3_000_000
#: Bits of a single word's hash that are kept.
WORD_BITS = 62
START, END = np.uint64(1), np.uint64(2)
COUNTS, GAINS = 0, 1


def packed(values: np.ndarray) -> bytes:
    """Numbers by significance of their bytes, compressed. Whole numbers take as many bytes as the largest needs."""
    if values.dtype.kind in "iu" and len(values):
        values = values.astype(np.result_type(np.min_scalar_type(values.min()), np.min_scalar_type(values.max())))
    plain = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    return values.dtype.str[1:].encode() + pa.compress(plain.tobytes(), codec="zstd", asbytes=True)


def unpacked(held: bytes, n: int, kind: str) -> np.ndarray:
    if not n:
        return np.zeros(0, kind)
    of = np.dtype(held[:2].decode())
    plain = pa.decompress(held[2:], n * of.itemsize, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(of.itemsize, n).T).reshape(-1).view(of).astype(kind, copy=False)


def distinct(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct first bits of the hashes in order, and which of them each hash has."""
    keys = hashes >> np.uint64(64 - bits)
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    # sorting places within the hashes is several times faster than sorting by them; it is right unless two keys differ only in the bits that places take
    order = (np.sort(keys << np.uint64(64 - bits) & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():
        return np.unique(keys, return_inverse=True)
    new = np.append(True, found[1:] != found[:-1])[:len(found)]
    which = np.empty(len(found), np.int64)
    which[order] = np.cumsum(new) - 1
    return found[new], which


class Block:
    """Some texts' words, each text between a start and an end, and the tokens whose context may still grow.

    Words are numbered by frequency, then come the end and the start.

    open: the positions of the tokens that aren't settled; of and at: their text and
    their place there, 0 being the start. chance: the probability of each under its
    longest retained context so far; seen: how often the next longer context occurs
    in the texts to learn from or, if that isn't known yet, how often the present one
    does, as a negative number. At first chance and the words' counts are kept for each
    distinct word, the end being the last, and the tokens are open whose previous word
    was seen twice.
    """

    def __init__(self, r: dict):
        lengths = np.array(r["lengths"], np.int64) + 2
        ends = np.cumsum(lengths)
        self.starts = starts = ends - lengths
        self.word = unpacked(r["tokens"], ends[-1], "i8")
        tokens = mix(np.append(unpacked(r["words"], r["n_words"], "u8"), [END, START]))[self.word]
        self.texts, self.running = len(lengths), running_sums(tokens)
        if r.get("open") is None:
            counts = unpacked(r["seen"], r["n_words"] + 1, "i8")
            counts = np.append(counts, counts[-1])  # a text has one start and one end, so both occur equally often
            follows = np.append(False, (counts >= 2)[self.word[:-1]])
            follows[starts] = False
            self.open = np.flatnonzero(follows)
            self.seen = counts[self.word[self.open - 1]]
            self.chance = unpacked(r["chance"], r["n_words"] + 1, "f4").astype(np.float64)[self.word[self.open]]
        else:
            self.open = np.cumsum(unpacked(r["open"], r["n_open"], "u4"), dtype=np.int64)
            self.chance = unpacked(r["chance"], r["n_open"], "f4").astype(np.float64)
            self.seen = unpacked(r["seen"], r["n_open"], "i8")
        by_text = np.diff(np.searchsorted(self.open, np.append(starts, ends[-1])))
        self.of = np.repeat(np.arange(self.texts), by_text)
        self.at = self.open - np.repeat(starts, by_text)
        self.learnt = np.repeat(~np.array(r["held_out"], bool), by_text)

    def contexts(self, length: int, which: np.ndarray) -> np.ndarray:
        """Hashes of the words before the chosen open tokens."""
        at = self.open[which]
        return mix(span_hash(self.running, at - length, at) + np.uint64(1))

    def keys(self, length: int) -> np.ndarray:
        """What a context length needs counted: each open token with its context, then the contexts not counted yet."""
        return np.append(span_hash(self.running, self.open - length, self.open + 1), self.contexts(length, self.seen <= 0))

    def keep(self, which: np.ndarray, chance: np.ndarray, seen: np.ndarray) -> dict:
        """Go on with the chosen open tokens. Returns the columns that hold them for the next length."""
        self.open, self.learnt, self.chance, self.seen = self.open[which], self.learnt[which], chance[which], seen[which]
        return {"open": packed(np.diff(self.open, prepend=0)), "n_open": len(self.open), "chance": packed(self.chance.astype(np.float32)), "seen": packed(self.seen)}


ASKED = "block long, kind int, part int, n long, keys binary, sums array<binary>"
ARROW_ASKED = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("n", pa.int64()), ("keys", pa.binary()), ("sums", pa.list_(pa.binary()))])
#: What is known of a block beside its texts. The rows that ask for the next length's counts stand in the same table, with a kind.
SCORED = ASKED + ", n_known array<long>, base_score array<double>, score array<double>, open binary, n_open long, chance binary, seen binary"
ARROW_SCORED = pa.schema([*ARROW_ASKED, ("n_known", pa.list_(pa.int64())), ("base_score", pa.list_(pa.float64())), ("score", pa.list_(pa.float64())),
                          ("open", pa.binary()), ("n_open", pa.int64()), ("chance", pa.binary()), ("seen", pa.binary())])
WIDTH = {COUNTS: "i8", GAINS: "f4"}


def requests(block: int, kind: int, hashes: np.ndarray, weights: list[np.ndarray], bits: int, parts: int) -> list[dict]:
    """Rows that ask for the sums of weights by hash over all blocks, split by ranges of hashes."""
    keys, which = distinct(hashes, bits)
    sums = [np.bincount(which, w, minlength=len(keys)).astype(WIDTH[kind]) for w in weights]
    cuts = np.searchsorted(keys, np.arange(parts + 1, dtype=np.float64) * 2.0 ** bits / parts)
    return [{"block": block, "kind": kind, "part": part, "n": int(b - a), "keys": packed(np.diff(keys[a:b], prepend=np.uint64(0))), "sums": [packed(v[a:b]) for v in sums]}
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def totals(rows: pa.Table) -> pa.Table:
    """Answer the requests of one range: the same rows with sums over all blocks, and a row of the range's own totals (block -1).

    Of the gains by SHARES only the larger is answered, as a negative number if it is the second, and as 0 if it is too small to retain a context.
    """
    asked = rows.to_pylist()
    kind = WIDTH[asked[0]["kind"]]
    keys = np.concatenate([np.cumsum(unpacked(r["keys"], r["n"], "u8"), dtype=np.uint64) for r in asked])
    keys -= keys.min()
    bits = max(int(keys.max()).bit_length(), 1)
    which = distinct(keys << np.uint64(64 - bits), bits)[1]
    ends = np.cumsum([0, *(r["n"] for r in asked)])
    answer, *second = (np.bincount(which, np.concatenate([unpacked(r["sums"][k], r["n"], kind) for r in asked])).astype(kind) for k in range(len(asked[0]["sums"])))
    for other in second:
        answer = np.where(np.maximum(answer, other) < LEAST_GAIN, 0, np.where(other > answer, -other, answer))
    for a, b, r in zip(ends, ends[1:], asked):
        r["keys"], r["sums"] = b"", [packed(answer[which[a:b]].astype(kind))]
    known = np.array([answer.sum(dtype="f8"), np.count_nonzero(answer)], "f8")
    asked.append({**asked[0], "block": -1, "n": 2, "keys": b"", "sums": [packed(known)]})
    return pa.Table.from_pylist(asked, ARROW_ASKED)


def answered(asked: DataFrame) -> StepTable:
    return StepTable(asked.select(ARROW_ASKED.names).groupBy("kind", "part").applyInArrow(totals, ASKED), "suffix_tree", compact=False)


def answers(rows: list[dict], kind: int, hashes: np.ndarray, bits: int) -> np.ndarray:
    """The sums that a block's requests of one kind brought, for each of the hashes asked for."""
    mine = sorted((r for r in rows if r["kind"] == kind), key=lambda r: r["part"])
    which = distinct(hashes, bits)[1]
    return np.concatenate([unpacked(r["sums"][0], r["n"], WIDTH[kind]) for r in mine])[which] if mine else np.zeros(0)


def counted(b: Block, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each open token stands after its context in the texts to learn from, how often the context does, and whether it could be retained.

    found: the counts of the block's keys.
    A context seen twice with different words foretells neither of them.
    """
    context = b.seen.copy()
    context[b.seen <= 0] = found[len(b.open):]
    together = found[:len(b.open)]
    return together, context, (context >= 2) & (context != -b.seen) & ((context > 2) | (together != 1))


def suffix_scores(df: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each text under a suffix tree learnt from all rows that aren't held out.

    Words are lower-cased in A-Z and end at ASCII white space; each text ends with a
    token of its own. base_score takes every token by itself, with half a count
    added to each known one and to all unknown ones together. score uses the
    longest retained context before a token, mixed with the shorter ones. A context
    is retained if the one without its first word is, and if it foretells the words
    that follow it in the training texts better than that one does, each occurrence
    being judged by the others. A context seen as often as the one without its first
    word is followed by the same words, so it isn't retained. Contexts have no greatest length: they grow by a word
    at a time until none is retained.

    Returns one row per input row: id_col, held_out, n_tokens, n_known, train_tokens,
    base_score and score. A null text counts as empty. Without training text the
    scores are those of unknown tokens. Other columns are left out, so their names can't clash.

    Texts are handled in blocks. A block asks for the counts of its distinct word
    sequences, which are added up by hash range, so no task holds the whole model.
    Tokens whose context can't grow are settled and ask no more.
    """
    job = "suffix_tree"
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = docs.schema["id"].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), 0

        def block(held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            batches, hashes, lengths = zip(*held)
            table = pa.Table.from_batches(batches).combine_chunks()
            found, which = distinct(np.concatenate(hashes), 64)
            counts = np.bincount(which, minlength=len(found))
            rank = np.empty(len(found), np.uint32)
            rank[np.argsort(-counts, kind="stable")] = np.arange(len(found))
            by_rank = np.empty_like(found)
            by_rank[rank] = found
            lengths = np.concatenate(lengths)
            ends = np.cumsum(lengths + 2) - 1
            tokens = np.full(ends[-1] + 1, len(found), np.uint32)
            tokens[ends - lengths - 1] = len(found) + 1
            tokens[np.arange(len(which)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)] = rank[which]
            ids = pa.ListArray.from_arrays(pa.array([0, table.num_rows], pa.int32()), table["id"].combine_chunks())
            return pa.record_batch([pa.array([task << 32 | seen]), ids, pa.array([lengths.tolist()], pa.list_(pa.int64())), pa.array([table["held_out"].to_pylist()], pa.list_(pa.bool_())),
                                    pa.array([packed(by_rank)], pa.binary()), pa.array([len(found)]), pa.array([packed(tokens)], pa.binary()), pa.array([len(which)])],
                                   ["block", "ids", "lengths", "held_out", "words", "n_words", "tokens", "n_tokens"])

        held, size = [], 0
        for batch in slices(batches, limit=SLICE):
            running, starts, ends, offsets = words(batch.column("text"))
            held.append((batch.select(["id", "held_out"]), span_hash(running, starts, ends), np.diff(offsets)))
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield block(held)
                held, size, seen = [], 0, seen + 1
        if held:
            yield block(held)

    held = f"block long, ids array<{kind}>, lengths array<long>, held_out array<boolean>, words binary, n_words long, tokens binary, n_tokens long"
    blocks = StepTable(docs.mapInArrow(tokenise, held), job, compact=False).rows
    n = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = min(WORD_BITS, n.bit_length() + 16)
    parts = max(1, n // SUMMED)

    def by_word(r: dict) -> np.ndarray:
        return np.append(unpacked(r["words"], r["n_words"], "u8"), END)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = batch.slice(row, 1).to_pylist()[0]
                lengths = np.array(r["lengths"], np.int64) + 2
                learnt = np.repeat(~np.array(r["held_out"], bool), lengths)
                counts = np.bincount(unpacked(r["tokens"], lengths.sum(), "u4")[learnt], minlength=r["n_words"] + 2)[:-1]
                yield pa.RecordBatch.from_pylist(requests(r["block"], COUNTS, by_word(r), [counts], WORD_BITS, parts), ARROW_ASKED)

    def count(b: Block, block: int, length: int) -> list[dict]:
        """Ask for what the next length needs."""
        return requests(block, COUNTS, b.keys(length), [np.append(b.learnt, b.learnt[b.seen <= 0])], bits, parts) if len(b.open) else []

    def with_answers(known: DataFrame | None, rows: DataFrame, each: Callable[[dict, list[dict]], list[dict]], schema: str) -> StepTable:
        """Apply a function to each block, with what is known of it, and the answers to its requests. Half of the blocks are moved at a time."""
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            r = {k: v for part in left.to_pylist() for k, v in part.items() if v is not None}
            return pa.Table.from_pylist(each(r, right.to_pylist()), ARROW_ASKED if schema == ASKED else ARROW_SCORED)

        state = blocks if known is None else blocks.unionByName(known.where("kind is null").drop(*ARROW_ASKED.names[1:]), allowMissingColumns=True)
        halves = [F.pmod(F.xxhash64("block"), F.lit(2)) == k for k in range(2)]
        first, second = (state.where(half).groupBy("block").cogroup(rows.where(half & (F.col("block") >= 0)).groupBy("block")).applyInArrow(run, schema) for half in halves)
        return StepTable(first, job, second, by="kind", compact=False)

    counts = answered(blocks.mapInArrow(count_words, ASKED))
    summary = [unpacked(r["sums"][0], 2, "f8") for r in counts.rows.where("block = -1").select("sums").collect()]  # one row for each range
    total, vocabulary = np.sum(summary, axis=0) if summary else (0.0, 0.0)

    def begin(r: dict, rows: list[dict]) -> list[dict]:
        found = answers(rows, COUNTS, by_word(r), WORD_BITS)
        chance = (found + 0.5) / (total + 0.5 * (vocabulary + 1))
        first = {"chance": packed(chance.astype(np.float32)), "seen": packed(found)}
        b = Block({**r, **first})
        known, logs = np.append(found > 0, False).astype(np.int64)[b.word], np.append(np.log10(chance), 0)[b.word]  # the start isn't counted
        base = np.add.reduceat(logs, b.starts)
        logs[b.open] = 0
        return [{"block": r["block"], "n_known": np.add.reduceat(known, b.starts), "base_score": base, "score": np.add.reduceat(logs, b.starts), "n_open": len(b.open), **first},
                *count(b, r["block"], 1)]

    def test(length: int) -> Callable[[dict, list[dict]], list[dict]]:
        """Ask for the gains of contexts, and pass on the counts by token, so that they aren't looked up again."""
        def each(r: dict, rows: list[dict]) -> list[dict]:
            if not r["n_open"]:
                return []
            b = Block(r)
            found = answers(rows, COUNTS, b.keys(length), bits)
            together, context, tested = counted(b, found)
            others = np.maximum(together[tested] - 1, 0) / (context[tested] - 1) / b.chance[tested]
            gains = [np.where(b.learnt[tested], np.log((1 - s) * others + s), 0) for s in SHARES]
            return [{"block": r["block"], "kind": COUNTS, "part": 0, "n": len(found), "keys": b"", "sums": [packed(found)]},
                    *requests(r["block"], GAINS, b.contexts(length, tested), gains, bits, parts)]

        return each

    def extend(length: int) -> Callable[[dict, list[dict]], list[dict]]:
        def each(r: dict, rows: list[dict]) -> list[dict]:
            scored = {k: r[k] for k in ("block", "n_known", "base_score", "score", "n_open")}
            if not r["n_open"]:
                return [scored]
            b = Block(r)
            together, context, tested = counted(b, next(unpacked(row["sums"][0], row["n"], "i8") for row in rows if row["kind"] == COUNTS))
            gain = np.zeros(len(b.open))
            if tested.any():
                gain[tested] = answers(rows, GAINS, b.contexts(length, tested), bits)
            retained = np.abs(gain) >= np.maximum(LEAST_GAIN, LEAST_EACH * context)
            share = np.where(retained, np.array(SHARES)[(gain < 0).astype(int)], 1.0)
            chance = (1 - share) * together / np.maximum(context, 1) + share * b.chance
            # the next longer context ends with the token before, which was counted after its own context if it was open (at first, if it isn't
            # open it follows a rare word, and so is rare there); if it occurs as often as this one, the same words follow both
            longer = np.where(np.diff(b.open, prepend=-1) == 1, np.roll(together, 1), 0 if length == 1 else -1)
            going = retained & (b.at > length) & ((longer < 0) | (longer >= 2) & (longer < context))
            score = np.array(r["score"]) + np.bincount(b.of[~going], np.log10(chance[~going]), minlength=b.texts)
            return [{**scored, "score": score, **b.keep(going, chance, np.where(longer < 0, -context, longer))}, *count(b, r["block"], length + 1)]

        return each

    state, length = with_answers(None, counts.rows, begin, SCORED), 0
    counts.remove()
    while not state.rows.where("n_open > 0").isEmpty():
        length += 1
        counts = answered(state.rows.where("kind is not null"))
        state.remove(COUNTS)
        tests = with_answers(state.rows, counts.rows, test(length), ASKED)
        counts.remove()
        gains = answered(tests.rows.where(F.col("kind") == GAINS))
        tests.remove(GAINS)
        longer = with_answers(state.rows, tests.rows.where(F.col("kind") == COUNTS).unionByName(gains.rows), extend(length), SCORED)
        for replaced in (state, tests, gains):
            replaced.remove()
        state = longer
    known = state.rows.where("kind is null").select("block", "n_known", "base_score", "score")
    each = blocks.select("block", "ids", "held_out", "lengths").join(known, "block").select(F.inline(F.arrays_zip("ids", "held_out", "lengths", "n_known", "base_score", "score")))
    return each.select(F.col("ids").alias(id_col), "held_out", (F.col("lengths") + 1).alias("n_tokens"), "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")
