"""Groups of near-duplicate texts from bottom-k sketches of one hash function."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrow_text import map_slices, mix, span_hash, words
from cohortwise.llm.stored import components, stored

#: Hash values that a sketch retains, and how many in a row two sketches must share to be compared.
RETAINED, RUN = 40, 3

#: Text hashed at once. A slice's hashes take some 40 times its bytes.
SLICE = 1 << 18


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed word shingles of each text, in order, and how many each text has.

    A text with fewer words than `width` has all of them as its one shingle.
    """
    running, starts, ends, offsets = words(texts)
    hashes = span_hash(running, starts, ends)
    counts = np.diff(offsets)
    owners = np.repeat(np.arange(len(counts)), counts)
    left = offsets[1:][owners] - np.arange(len(hashes))  # words from here to the text's end
    padded = np.append(hashes, np.zeros(width, np.uint64))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        total = np.where(left > k, mix(total + padded[k: k + len(hashes)]), total)
    first = np.arange(len(hashes)) == offsets[:-1][owners]
    full = (left >= width) | first
    values, owners = total[full], owners[full]
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.bincount(owners[new], minlength=len(counts))


def sketches(df: DataFrame, width: int) -> DataFrame:
    """id, the set's size, a key that only equal sets share, and hashes of RUN neighbours among the smallest RETAINED hash values.

    The sketch's end joins its beginning, so that small sets' last values have runs too.
    """
    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            values, counts = shingle_sets(batch.column("text"), width)
            before = np.cumsum(counts) - counts
            ends = np.append(before, len(values))
            sums = [np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(salt)))) for salt in (1, 2)]
            keys = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], 1)
            kept = np.minimum(counts, RETAINED)
            at = np.repeat(before - (np.cumsum(kept) - kept), kept) + np.arange(kept.sum())
            place = at - np.repeat(before, kept)
            run = np.zeros(len(at), np.uint64)
            for k in range(RUN):
                run = mix(run + values[at - place + (place + k) % np.repeat(kept, kept)])
            bounds = pa.array(np.append(0, np.cumsum(kept)), pa.int32())
            return pa.record_batch({"id": batch.column("id"), "n": pa.array(counts.astype(np.int64)),
                                    "key": pa.array([k.tobytes() for k in keys], pa.binary()), "runs": pa.ListArray.from_arrays(bounds, pa.array(run.view(np.int64)))})

        return each

    return map_slices(df, make, f"id {df.schema['id'].dataType.simpleString()}, n long, key binary, runs array<long>", limit=SLICE)


def confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes leave a link possible and whose full sets confirm it."""
    side = lambda df, name: df.select(*[F.col(c).alias(c if c == "id" else f"{name}_{c}") for c in df.columns]).withColumnRenamed("id", name)
    sizes = nodes.select("id", "n")
    possible = (pairs.join(side(sizes, "a"), "a").join(side(sizes, "b"), "b")
                .where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")).select("a", "b"))
    both = possible.join(side(texts, "a"), "a").join(side(texts, "b"), "b")

    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = []
            for name in ("a_text", "b_text"):
                values, counts = shingle_sets(batch.column(name), width)
                sets.append(np.split(values, np.cumsum(counts)[:-1]))
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64) - shared
            return pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(100 * shared >= percent * union))

        return each

    kind = pairs.schema["a"].dataType.simpleString()
    return map_slices(both, make, f"a {kind}, b {kind}", text="a_text", limit=SLICE)


def still_possible(members: DataFrame, texts: DataFrame, width: int, percent: int, job: str) -> DataFrame:
    """Pairs (a, b) with different labels that met the same centre and may be linked. members: centre, id, label.

    Only what sets texts apart from their centre is compared. Of two linked texts in
    different groups one is not linked with the centre, so it differs more from the centre
    than from the other text. Both then differ from the centre in some of the same
    shingles, and how many follows from the sizes. As that many must be left from the first
    common one on, it is among the rarest, which few of a large group of copies share.
    """
    several = members.groupBy("centre").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("centre")
    members = stored(members.join(several, "centre"), job)
    asked = members.select("id").unionByName(members.select(F.col("centre").alias("id"))).distinct()

    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            values, counts = shingle_sets(batch.column("text"), width)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values.view(np.int64)))
            return pa.record_batch([batch.column("id"), lists], ["id", "shingles"])

        return each

    sets = stored(map_slices(texts.join(asked, "id", "left_semi"), make, f"id {texts.schema['id'].dataType.simpleString()}, shingles array<long>", limit=SLICE), job)
    centres = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("others"))
    # rows with the same id and different texts are told apart by the hash of their difference
    differences = (members.join(sets, "id").join(centres, "centre")
                   .withColumn("apart", F.array_union(F.array_except("shingles", "others"), F.array_except("others", "shingles")))
                   .select("centre", "id", "label", F.size("shingles").alias("n"), F.size("apart").alias("differ"),
                           F.xxhash64("apart").alias("version"), F.explode("apart").alias("shingle")))
    differences = stored(differences, job)
    shared = differences.groupBy("centre", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    rarest_last = Window.partitionBy("centre", "id", "version").orderBy(F.desc("held"), "shingle")
    slack = 100 - percent
    ranked = (differences.join(shared, ["centre", "shingle"]).withColumn("left", F.dense_rank().over(rarest_last))
              .where(percent * (F.col("differ") - F.col("left")) <= slack * F.col("n")))
    x, y = ranked.alias("x"), ranked.alias("y")
    low = F.least("x.n", "y.n")
    return (x.join(y, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") < F.col("y.label"))
                   & (100 * low >= percent * F.greatest("x.n", "y.n"))
                   & (percent * (F.col("x.differ") + F.col("y.differ") - 2 * F.least("x.left", "y.left")) <= slack * low))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(df: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of word shingles are similar, directly or through others.

    Words are lower-cased in A-Z and end at ASCII white space. Two texts are linked
    when the sets of their shingles of `width` words have a Jaccard similarity of
    `percent` hundredths or more. Returns one row per input row: id_col, n_shingles,
    component_id (the smallest id in the group) and kept (whether it is that one).

    Texts with equal sets count once. Others meet in inverted lists of the values
    that their sketches retain. In each list all members are first compared with
    the one that has most company in all its lists, which joins large groups of
    copies without comparing all their pairs; what is still apart is then
    compared where it differs from that member in the same rare shingles. A text without words is linked with nothing. A row without an id
    belongs to the group of equal texts, if any, and else is kept. Other columns are
    left out, so their names can't clash.
    """
    job = "near_duplicates"
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stored(sketches(docs, width), job)
    known = sets.where("n > 0 and id is not null")
    nodes = known.groupBy("key").agg(F.min(F.struct("id", "n", "runs")).alias("x")).select("key", "x.*")

    entries = nodes.select("id", F.explode("runs").alias("run"))
    held = entries.withColumn("held", F.count("*").over(Window.partitionBy("run"))).where("held > 1")
    held = stored(held, job)
    company = held.groupBy("id").agg(F.sum("held").alias("company"))
    lists = held.join(company, "id").select("run", "id", F.struct("company", "id").alias("rank"))
    centres = lists.groupBy("run").agg(F.max("rank").alias("centre")).select("run", "centre.id").withColumnRenamed("id", "centre")
    met = stored(lists.join(centres, "run").where("id <> centre").select("centre", "id").distinct(), job)
    first = met.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    texts = stored(docs.join(company.select("id"), "id", "left_semi"), job)
    links = stored(confirmed(first, nodes, texts, width, percent), job)
    labels = components(links, job)

    members = met.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    rest = still_possible(members, texts, width, percent, job).join(first, ["a", "b"], "left_anti")
    more = stored(confirmed(rest, nodes, texts, width, percent), job)
    if not more.isEmpty():
        labels = components(links.unionByName(more), job)

    group = (nodes.select("key", F.col("id").alias("node")).join(labels, "node", "left")
             .select("key", F.coalesce("label", "node").alias("component_id")))
    return (sets.join(group, "key", "left")
            .withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
