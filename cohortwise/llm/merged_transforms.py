"""Removing long byte strings that occur earlier, found by merging Burrows-Wheeler transforms."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrow_text import flat_bytes, map_slices, running_hash, slices, span_hash
from cohortwise.llm.stored import possibly_in, stored

#: A window's anchor is its smallest hashed string of GRAM bytes.
GRAM = 20
#: Bytes that are coded at once; it divides the windows' length. A pass of the refinement looks at up to so many codes.
STEP, CODES = 4, 5
#: Segments in one merge, on average, and in one shard of it.
MERGE, SHARD = 1_500, 500
#: An anchor in more distinct surroundings than this has its windows compared one by one, as a merge holds all of an anchor's segments.
MOST = 6_000
SLICE = 1 << 18
#: A segment's place is its start within the text below this bit, and above it a few bits of the text's hash.
PLACE = 40


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut all windows of `length` bytes into runs with the same anchor: text, start, windows, anchor and content of each.

    Equal windows have equal anchors in whatever text they stand. anchor and
    content are hashes, of the anchor and of all bytes in the run's windows.
    """
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    running = running_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hash(running, at, at + GRAM)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least, width, reach = grams & ~low | at.astype(np.uint64), length - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach: width - reach + n])
    anchor = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:n] == text[length - 1:]
    new = whole.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (text[1:n] != text[:n - 1])
    starts = np.flatnonzero(new)
    counts = np.add.reduceat(whole.astype(np.int64), starts) if len(starts) else starts
    return text[starts], starts - offsets[text[starts]], counts, grams[anchor[starts]], span_hash(running, starts, starts + counts + length - 1)


def stable_order(codes: np.ndarray) -> np.ndarray:
    """The order that sorts codes and leaves equal ones as they are. numpy counts values of 16 bits instead of comparing them, so larger codes are sorted by halves."""
    if codes.dtype == np.uint16:
        return np.argsort(codes, kind="stable")
    order = np.argsort(codes.astype(np.uint16), kind="stable")
    return order[np.argsort((codes >> np.uint32(16)).astype(np.uint16)[order], kind="stable")]


class Transform:
    """The rotations of some segments in sorted order, by their first bytes: where each begins, and the bytes before it."""

    def __init__(self, codes: np.ndarray, before: np.ndarray, rotations: np.ndarray, passes: int):
        for _ in range(passes):
            rotations = before[rotations]
            rotations = rotations[stable_order(codes[rotations])]
        self.rotations, self.preceding = rotations, codes[before[rotations]]


def merge(shards: list[Transform], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards without comparing their rotations: all rotations in order, and the interval of each.

    The interleaving says which shard the next rotation comes from. Each pass puts
    it in order of the preceding bytes, which makes it right for as many bytes
    more. Neighbours that no pass has told apart have a common prefix of all
    the bytes looked at, and are in the same interval.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.rotations) for s in shards])
    preceding = np.concatenate([s.preceding for s in shards])
    interval = np.zeros(len(source), np.int32)
    for _ in range(passes):
        held = np.empty_like(preceding)
        held[np.argsort(source, kind="stable")] = preceding
        order = stable_order(held)
        held, interval, source = held[order], interval[order], source[order]
        interval = np.append(0, np.cumsum((held[1:] != held[:-1]) | (interval[1:] != interval[:-1]), dtype=np.int32))
    rotations = np.empty(len(source), np.int64)
    rotations[np.argsort(source, kind="stable")] = np.concatenate([s.rotations for s in shards])
    return rotations, interval


def repeated_windows(data: np.ndarray, lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in data, sorted into intervals whose first `length` bytes are equal, and the intervals' numbers.

    data holds segments end to end. A rotation that would run over its segment's end is left out.
    """
    starts = np.cumsum(lengths) - lengths
    of = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(data)) - starts[of]
    passes = length // STEP
    together = max(k for k in range(1, CODES + 1) if passes % k == 0)
    before = starts[of] + (at - together * STEP) % lengths[of]
    values = np.zeros(len(data), np.uint32)
    for k in range(STEP):
        values = values << np.uint32(8) | data[starts[of] + (at + k) % lengths[of]]
    codes = single = np.unique(values, return_inverse=True)[1]
    for k in range(1, together):
        codes = np.unique(codes << 32 | single[starts[of] + (at + k * STEP) % lengths[of]], return_inverse=True)[1]
    codes = codes.astype(np.uint16 if codes.max() < 1 << 16 else np.uint32)
    passes //= together
    cuts = np.append(starts[::SHARD], len(data))
    shards = [Transform(codes, before, np.arange(a, b), passes) for a, b in zip(cuts, cuts[1:])]
    rotations, interval = merge(shards, passes)
    fits = at[rotations] + length <= lengths[of[rotations]]
    return rotations[fits], interval[fits]


def later_windows(rows: pa.Table, length: int) -> pa.Table:
    """Which windows of the segments in rows stand in an earlier place too, as runs: id, place and number of windows."""
    data, offsets = flat_bytes_of(rows["bytes"])
    lengths = np.diff(offsets)
    positions, interval = repeated_windows(data, lengths, length)
    of = np.searchsorted(offsets, positions, "right") - 1
    ids, places = rows["id"].to_numpy(), rows["place"].to_numpy()
    place = places[of] + positions - offsets[of]
    order = np.lexsort((place, ids[of], interval))
    later = np.zeros(len(data) + 1, bool)
    later[positions[order[1:]]] = interval[order[1:]] == interval[order[:-1]]
    edges = np.flatnonzero(np.diff(np.append(False, later).astype(np.int8)))  # a segment's last bytes start no window, so runs end with it
    first, last = edges[::2], edges[1::2]
    of = np.searchsorted(offsets, first, "right") - 1
    return pa.table({"id": ids[of], "place": places[of] + first - offsets[of], "windows": last - first})


def flat_bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def version(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A few bits of each text's hash above PLACE: they tell texts with the same id apart."""
    return (span_hash(running_hash(data), offsets[:-1], offsets[1:]) >> np.uint64(PLACE + 1)).astype(np.int64) << PLACE


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """id, place and number of windows of all runs of windows that start earlier too. docs: id (long) and text."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            data, offsets = flat_bytes(batch.column("text"))
            text, start, windows, anchor, content = segments(data, offsets, length)
            yield pa.record_batch({"id": batch.column("id").take(pa.array(text)), "place": pa.array(version(batch.column("text"), data, offsets)[text] + start),
                                   "windows": pa.array(windows.astype(np.int32)), "anchor": pa.array(anchor.view(np.int64)), "content": pa.array(content.view(np.int64))})

    found = stored(docs.mapInArrow(anchors, "id long, place long, windows int, anchor long, content long"), "repeated_bytes")
    kinds = stored(found.groupBy("anchor", "content").agg(F.min(F.struct("id", "place", "windows")).alias("first"), F.count("*").alias("held")), "repeated_bytes")
    several = kinds.where("held > 1").select("anchor", "content", "first")
    copies = (possibly_in(found.select("anchor", "content", F.struct("id", "place", "windows").alias("run")), several, "content").where("possible")
              .join(several, ["anchor", "content"]).where("run <> first").select("run.id", "run.place", F.col("run.windows").cast("long").alias("windows")))

    # segments whose anchor stands in other surroundings elsewhere may share some of their windows
    surroundings = kinds.groupBy("anchor").agg(F.count("*").alias("surroundings")).where("surroundings > 1")
    edges = stored(kinds.join(surroundings, "anchor").select("first.*", "anchor", (F.col("surroundings") > MOST).alias("frequent")), "repeated_bytes")
    merges = max(1, edges.where("not frequent").count() // MERGE)

    def with_segments(edges: DataFrame) -> DataFrame:
        wanted = edges.groupBy("id").agg(F.collect_list(F.struct("place", "windows", "anchor")).alias("wanted"))
        return possibly_in(docs, edges.select("id")).where("possible").select("id", "text").join(wanted, "id")

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches, limit=SLICE):
            data, offsets = flat_bytes(batch.column("text"))
            lists = batch.column("wanted")
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            place, windows, anchor = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            mine = place >> PLACE == version(batch.column("text"), data, offsets)[row] >> PLACE
            row, place, windows, anchor = row[mine], place[mine], windows[mine], anchor[mine]
            yield batch.column("id").take(pa.array(row)), data, offsets[row] + (place & (1 << PLACE) - 1), place, windows, anchor

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, starts, place, windows, anchor in located(batches):
            held = data.tobytes()
            yield pa.record_batch({"id": ids, "place": pa.array(place), "part": pa.array(anchor % merges),
                                   "bytes": pa.array([held[a:b] for a, b in zip(starts.tolist(), (starts + windows + length - 1).tolist())], pa.binary())})

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, starts, place, windows, _ in located(batches):
            of = np.repeat(np.arange(len(windows)), windows)
            step = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = starts[of] + step
            yield pa.record_batch({"id": ids.take(pa.array(of)), "place": pa.array(place[of] + step),
                                   "window": pa.array(span_hash(running_hash(data), at, at + length).view(np.int64))})

    cuts = with_segments(edges.where("not frequent")).mapInArrow(cut, "id long, place long, part long, bytes binary")
    partial = cuts.groupBy("part").applyInArrow(lambda rows: later_windows(rows, length), "id long, place long, windows long")
    runs = copies.unionByName(partial)
    if not edges.where("frequent").isEmpty():
        alone = stored(with_segments(edges.where("frequent")).mapInArrow(single, "id long, place long, window long"), "repeated_bytes")
        firsts = alone.groupBy("window").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("held")).where("held > 1")
        runs = runs.unionByName(alone.join(firsts, "window").where("id <> first.id or place <> first.place").select("id", "place", F.lit(1).cast("long").alias("windows")))
    return stored(runs, "repeated_bytes")


def removed(texts: pa.Array, runs: pa.Array, length: int) -> Iterator[tuple[bytes, int, int]]:
    """For each text what is left of its bytes, how many go, and in how many spans."""
    data, offsets = flat_bytes(texts)
    versions = version(texts, data, offsets) >> PLACE
    for k, found in enumerate(runs):
        own = data[offsets[k]: offsets[k + 1]]
        change = np.zeros(len(own) + 1, np.int64)
        if found.is_valid:
            place, windows = (x.to_numpy(zero_copy_only=False) for x in found.values.flatten())
            mine = place >> PLACE == versions[k]
            start = place[mine] & (1 << PLACE) - 1
            np.add.at(change, start, 1)
            np.add.at(change, start + windows[mine] + length - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        yield own[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(np.diff(np.append(False, gone).astype(np.int8)) == 1))


def drop_repeated_bytes(df: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                        carried: list[str] | None = None) -> DataFrame:
    """Remove from each text all bytes within a string of `length` bytes that also starts earlier.

    Earlier means in a text with a smaller id, or before in the same text; strings
    are judged on the input, and none crosses texts. Returns one row per input row:
    id_col, n_bytes, n_removed, n_spans, kept_sha256 of the bytes that stay, and
    kept_text, those bytes as text without characters that lost a part. A null text
    counts as empty. A row without an id stays whole, and nothing is removed on its
    account. Rows with the same id and text are one document; those with the same id
    and different texts are told apart in an order of their own. Other columns are
    left out, so their names can't clash; those named in carried come along in a
    struct of that name.
    """
    if length % STEP or length < GRAM:
        raise ValueError(f"the length must be a multiple of {STEP} and at least {GRAM}")
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     *([F.struct(*carried).alias("carried")] if carried else []))
    along = ["carried"] if carried else []
    runs = repeated_runs(docs.where("id is not null").select("id", "text"), length)
    lists = runs.groupBy("id").agg(F.collect_list(F.struct("place", "windows")).alias("runs"))
    asked = possibly_in(docs, runs.select("id"))
    touched = asked.where("possible").select("id", "text", *along).join(lists, "id", "left")
    whole = asked.where("not possible").select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                               F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), F.col("text").alias("kept_text"), *along)

    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            kept, gone, spans = zip(*removed(batch.column("text"), batch.column("runs"), length))
            return pa.record_batch({
                "id": batch.column("id"), "n_bytes": pa.array([len(k) + g for k, g in zip(kept, gone)], pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                "kept_text": pa.array([k.decode(errors="ignore") for k in kept], pa.string()), **{c: batch.column(c) for c in along}})

        return each

    rest = map_slices(touched, make, whole.schema)
    return whole.unionByName(rest).withColumnRenamed("id", id_col)
