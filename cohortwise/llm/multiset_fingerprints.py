"""Fingerprints of texts as multisets of paragraphs, which can be added and taken away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 32-bit sums of paragraph hashes, which tell whether texts are equal.
EXACT = 8
#: Long numbers that each hold three 20-bit counters of the phrases whose hash has a certain bit, which tell how alike texts are.
COUNTERS = 40
PHRASE_WORDS = 2
_LOW = (1 << 32) - 1
_THREE = 1 | 1 << 20 | 1 << 40
_PACKED = (1 << 60) - 1
_PHRASE = rf"(?:\S++\s*+){{1,{PHRASE_WORDS}}}+"


def fingerprints(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """keys and `fingerprint`, an array of EXACT + COUNTERS + 1 numbers, for each distinct value of keys.

    A text's paragraphs are its lines. Each gives a wide vector of hash values, and
    the fingerprint is their sum, each place modulo a power of two: so the order of
    paragraphs doesn't matter. Rows with the same keys are parts of one text.
    """
    paragraphs = df.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("paragraph"))
    phrases = paragraphs.select(*keys, "paragraph", F.posexplode_outer(F.regexp_extract_all("paragraph", F.lit(_PHRASE), F.lit(0))).alias("at", "phrase"))
    first = F.coalesce("at", F.lit(0)) == 0
    hashed = phrases.select(
        *keys, F.when(F.col("phrase").isNotNull(), 1).otherwise(0).alias("phrases"),
        *[F.when(first, F.xxhash64(F.lit(k), "paragraph")).otherwise(0).alias(f"whole{k}") for k in range(EXACT // 2)],
        *[F.when(F.col("phrase").isNotNull(), F.xxhash64(F.lit(k), F.rtrim("phrase"))).otherwise(0).alias(f"part{k}") for k in range(2)])
    low = lambda c: F.col(c).bitwiseAND(F.lit(_LOW))
    high = lambda c: F.shiftrightunsigned(c, 32)
    exact = [F.sum(half(f"whole{k}")) for k in range(EXACT // 2) for half in (low, high)]
    # 20 places each of two hashes; beyond 2 ** 23 phrases a sum no longer fits and counts as zero
    counters = [F.coalesce(F.try_sum(F.shiftrightunsigned(f"part{k}", i).bitwiseAND(F.lit(_THREE))), F.lit(0)) for k in range(2) for i in range(COUNTERS // 2)]
    summed = hashed.groupBy(*keys).agg(*[s.alias(f"s{i}") for i, s in enumerate([*exact, *counters, F.sum("phrases")])])
    return summed.select(*keys, wrapped(F.array(*[F.col(f"s{i}").cast("long") for i in range(EXACT + COUNTERS + 1)])).alias("fingerprint"))


def wrapped(values: Column) -> Column:
    """Each place modulo its power of two."""
    return F.transform(values, lambda x, i: x.bitwiseAND(F.when(i < EXACT, F.lit(_LOW)).otherwise(F.lit(_PACKED))))


def with_paragraphs(a: Column, b: Column) -> Column:
    """The fingerprint of a text with another's paragraphs inserted."""
    return wrapped(F.zip_with(a, b, lambda x, y: x + y))


def without_paragraphs(a: Column, b: Column) -> Column:
    """The fingerprint of a text with another's paragraphs deleted."""
    return wrapped(F.zip_with(a, b, lambda x, y: x - y))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts' phrases are, from 0 to 1: the cosine that their counters estimate.

    The standard error is about 0.09. Equal fingerprints give 1; two texts without a
    phrase in common give about 0.
    """
    def centred(x: Column) -> Column:
        counters = F.slice(x, EXACT + 1, COUNTERS)
        lane = lambda shift: F.transform(counters, lambda c: F.shiftrightunsigned(c, shift).bitwiseAND(F.lit((1 << 20) - 1)))
        return F.transform(F.concat(lane(0), lane(20), lane(40)), lambda c: (2 * c - F.element_at(x, -1)).cast("double"))

    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    x, y = centred(a), centred(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    return F.when(a == b, 1.0).when(size > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(x, y) / size))).otherwise(0.0)


def text_form(fingerprint: Column) -> Column:
    """The fingerprint as base64."""
    return F.base64(F.unhex(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")))


def next_texts(df: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """part, place, guest, id, text and next_text: the text of the row with the next higher id; after the last comes the first.

    Rows are dealt into parts by id ranges. The first row of a part is also a guest
    at the end of the part before, so no part needs another. Rows without an id
    come before all others.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = rows.select("id").where("id is not null")
    cuts = sorted(set(ids.agg(F.percentile_approx("id", [k / parts for k in range(parts)], 100 * parts)).first()[0] or []))
    part_of = lambda bounds: F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b <= F.col("id"))) if bounds else F.lit(0)
    # one row for each part
    firsts = sorted(r["first"] for r in ids.groupBy(part_of(cuts).alias("part")).agg(F.min("id").alias("first")).collect())
    part = part_of(firsts)
    is_first = F.array_contains(F.lit(firsts).cast("array<long>"), F.col("id")) if firsts else F.lit(False)
    parts_of = F.when(is_first & (part == 1), F.array(part, F.lit(0), F.lit(len(firsts)))).when(is_first, F.array(part, part - 1)).otherwise(F.array(part))
    dealt = rows.select("id", "text", F.posexplode(parts_of).alias("guest", "part"))
    order = Window.partitionBy("part").orderBy(F.col("guest") > 0, "id", F.xxhash64("text"))
    return dealt.select("part", F.row_number().over(order).alias("place"), (F.col("guest") > 0).alias("guest"), "id", "text",
                        F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"))


def edited_neighbours(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """How far fingerprints tell a text from an edited version and from its neighbour.

    The edited text has the last half of the characters, rounded down, replaced by
    as many of the next text's first. Returns one row per input row: id_col,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null texts count as empty. Rows without an id come before the first
    id; rows that share one follow each other. Other columns are left out.
    """
    parts = parts or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = next_texts(df, id_col, text_col, parts).select("part", "place", "guest", "id", F.char_length("text").cast("long").alias("n_chars"), "text", F.concat(
        F.left("text", F.char_length("text") - half), F.left("next_text", half)).alias("edited"))
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["part", "place", "guest", "id", "n_chars", "edited_sha256", "version"]
    versions = F.when(F.col("guest"), F.array("text")).otherwise(F.array("text", "edited"))
    # texts were dealt out by part, which serves the sums and the window below too
    summed = fingerprints(rows.select(*keys[:-1], F.posexplode(versions).alias("version", "text")), keys, "text")
    order = Window.partitionBy("part").orderBy("place", "version")
    sided = summed.select("*", F.col("fingerprint").alias("own"), F.lead("fingerprint", 1).over(order).alias("edited"), F.lead("fingerprint", 2).over(order).alias("next"))
    return (sided.where("version = 0 and not guest").select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", text_form(F.col("own")).alias("fingerprint"),
        text_form(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        F.coalesce(likeness(F.col("own"), F.col("next")), F.lit(0.0)).alias("near_next")))
