"""What conversations share: a trie of their common beginnings.

A node is a distinct sequence of first turns. Training on a node once, instead of
once for each conversation that begins with it, saves its tokens; the trie shows
how many. A conversation may hold any number of turns and any number of
conversations may share a beginning: all groups are cut into bounded parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.perfect_slots import perfect_slots
from cohortwise.llm.stored import stored

#: Turns of one conversation that stay together when node totals are added up.
SEGMENT = 256
#: Segments that a task adds up at a time.
SEGMENTS_AT_ONCE = 20_000
#: Decimal ids joined at a time, in bytes.
IDS_AT_ONCE = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"
_DIGEST = ["high", "low"]


def _running(rows: DataFrame, order: list[str], totals: dict[str, Column], aggregate) -> DataFrame:
    """rows with running totals (sums or exclusive ors) over each conversation, whose rows may lie in several ranges."""
    here = Window.partitionBy("range", "conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("range", "conv_id").agg(*[aggregate(c).alias(f"_{n}") for n, c in totals.items()])
    before = ends.select("range", "conv_id", *[aggregate(f"_{n}").over(earlier).alias(f"_{n}") for n in totals]).where(
        " or ".join(f"_{n} is not null" for n in totals))
    both = rows.select("*", *[aggregate(c).over(here).alias(n) for n, c in totals.items()]).join(before, ["range", "conv_id"], "left")
    combine = Column.bitwiseXOR if aggregate is F.bit_xor else Column.__add__
    return both.withColumns({n: combine(F.col(n), F.coalesce(f"_{n}", F.lit(0))) for n in totals}).drop(*[f"_{n}" for n in totals])


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, role, text and the turn's position in its conversation, from 1.

    Turns are ordered by `turn`, nulls first; those with the same number by role and
    a hash of the text. A null role or text becomes empty. Rows without a conv_id
    belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["turn", "role", "tie"]
    ranged = turns.withColumn("tie", F.xxhash64("text")).repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id())
    return _running(stored(ranged, "turns"), order, {"position": F.lit(1)}, F.sum).select("conv_id", F.col("position").cast("long"), "role", "text")


def _prefixes(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """For each conversation and each number of first turns: a digest of these turns, that of one turn fewer, and the last one's words.

    A digest combines the hashes of the turns with their positions, so that it can
    be continued from one range of turns to the next.
    """
    turns = number_turns(conversations).select("conv_id", "position", F.xxhash64("role", "text").alias("one"), F.xxhash64(F.lit("second"), "text", "role").alias("two"),
                                               F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    ranged = stored(turns.repartitionByRange("conv_id", "position").withColumn("range", F.spark_partition_id()), "turns")
    own = {"high": F.xxhash64("position", "one"), "low": F.xxhash64("two", "position")}
    paths = _running(ranged, ["position"], own, F.bit_xor)
    root = ids.where("conv_id is not null").select("conv_id").union(ranged.select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    return (paths.select("conv_id", F.col("position").alias("depth"), *_DIGEST, *[F.col(n).bitwiseXOR(c).alias(f"parent_{n}") for n, c in own.items()], "words")
            .unionByName(root.select("conv_id", zero.alias("depth"), zero.alias("high"), zero.alias("low"), F.lit(None).cast("long").alias("parent_high"),
                                     F.lit(None).cast("long").alias("parent_low"), zero.alias("words"))))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes on the paths of some segments, each node with those below it."""
    for batch in batches:
        for start in range(0, batch.num_rows, SEGMENTS_AT_ONCE):
            part = batch.slice(start, SEGMENTS_AT_ONCE)
            path = part.column("path")
            lengths = np.diff(path.offsets.to_numpy())
            depth, high, low, leaves, saved = (path.flatten().field(k).to_numpy() for k in range(5))
            slots, n = perfect_slots(high.view(np.uint64), low.view(np.uint64))
            first = np.cumsum(lengths) - lengths
            above = np.roll(slots, 1)
            above[first] = -1
            parent, level, names = np.full(n, -1), np.zeros(n, np.int64), np.zeros((2, n), np.int64)
            parent[slots], level[slots], names[0, slots], names[1, slots] = above, depth, high, low
            totals = np.zeros((2, n), np.int64)
            for total, values, later in zip(totals, (leaves, saved), ("later_leaves", "later_saved")):
                np.add.at(total, slots, values)
                np.add.at(total, slots[first + lengths - 1], part.column(later).to_numpy())
            order = np.argsort(-level, kind="stable")
            for same in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
                same = same[parent[same] >= 0]
                for total in totals:
                    np.add.at(total, parent[same], total[same])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*names, *totals)], ["high", "low", "n_leaves", "saved_tokens"])


def _subtree_totals(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """high, low, n_leaves and saved_tokens of each node's subtree.

    Each node's own values stand once, in the path of its smallest member. Tasks add
    up any whole segments of paths in arrays, and nodes that several tasks met are
    summed at the end. What lies beyond a segment is added at its last turn.
    """
    segment = F.floor(F.col("depth") / SEGMENT)
    values = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    rows = prefixes.select("conv_id", "depth", *_DIGEST).join(values, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    paths = rows.groupBy("conv_id", segment.alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "high", "low", "leaves", "saved"))).alias("path"))
    sums = values.groupBy("conv_id", segment.alias("segment")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    beyond = sums.where("segment > 0").groupBy("conv_id").agg(F.max("segment").alias("last"))
    every = beyond.select("conv_id", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("segment")).join(sums, ["conv_id", "segment"], "left")
    later = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    carried = every.select("conv_id", "segment", F.sum("leaves").over(later).alias("later_leaves"), F.sum("saved").over(later).alias("later_saved"))
    ready = paths.join(carried, ["conv_id", "segment"], "left").fillna(0, ["later_leaves", "later_saved"]).where(
        F.exists("path", lambda x: (x.leaves > 0) | (x.saved > 0)) | (F.col("later_leaves") > 0) | (F.col("later_saved") > 0))
    parts = ready.select("path", "later_leaves", "later_saved").mapInArrow(_add_up, "high long, low long, n_leaves long, saved_tokens long")
    return parts.groupBy(*_DIGEST).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one node as comma-joined ids."""
    node, ids, size = None, [], 0
    for batch in batches:
        for high, low, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if (high, low) != node or size > IDS_AT_ONCE:
                if ids:
                    yield _chunk(node, ids)
                node, ids, size = (high, low), [], 0
            ids.append(conv_id)
            size += 20
    if ids:
        yield _chunk(node, ids)


def _chunk(node: tuple[int, int], ids: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"high": node[0], "low": node[1], "first": ids[0], "ids": ",".join(map(str, ids))}])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's chunks of ids, which follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "ids"))):
            if (high, low) == node:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256(ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["high", "low", "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *_DIGEST)).alias("end")).select("end.high", "end.low", "conv_id")
    chunks = last.repartitionByRange(*_DIGEST, "conv_id").sortWithinPartitions(*_DIGEST, "conv_id").mapInArrow(_join_ids, "high long, low long, first long, ids string")
    return chunks.repartition(*_DIGEST).sortWithinPartitions(*_DIGEST, "first").mapInArrow(_hash_ids, "high long, low long, ends_sha256 string")


def _with_parent(nodes: DataFrame) -> DataFrame:
    """nodes with parent_conv_id. Parents of more than a thousandth of all nodes, a thousand at most, are broadcast."""
    total = nodes.count()
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") * 1000 > total
    on = ["parent_high", "parent_low"]
    asked = nodes.join(F.broadcast(parents.where(many).drop("n_children")), on, "left")
    found = F.col("parent_conv_id").isNotNull() | F.col("parent_high").isNull()
    return asked.where(found).unionByName(asked.where(~found).drop("parent_conv_id").join(parents.where(~many).drop("n_children"), on))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations (conv_id, turn, role, text).

    ids (column conv_id) may name conversations that have no turn; they belong to the
    root, which all conversations begin with. Turns are ordered as in `number_turns`;
    a repeated row is one more turn. Without conversations there is no node.

    conv_id: smallest conversation that begins with the node; depth: its turns;
    parent_conv_id: that of the node one turn shorter, null for the root; n_convs:
    conversations that begin with it; n_children: nodes one turn longer; n_leaves:
    nodes without children among it and those below; saved_tokens: words that are
    saved if each of these nodes is read once; ends_sha256: hash of the ids of the
    conversations that end here, in ascending order with commas between them.
    """
    ids = conversations.select("conv_id") if ids is None else ids
    prefixes = stored(_prefixes(conversations, ids), "prefixes")
    nodes = prefixes.groupBy(*_DIGEST).agg(F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent_high", "parent_low", "words")])
    nodes = stored(nodes, "nodes")
    children = nodes.where("parent_high is not null").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, _DIGEST, "left").fillna(0, ["n_children"]), "nodes")
    rows = _with_parent(nodes).join(_subtree_totals(prefixes, nodes), _DIGEST).join(_ends(prefixes), _DIGEST, "left")
    return rows.select(*[F.col(c).cast("long") for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
                       F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
