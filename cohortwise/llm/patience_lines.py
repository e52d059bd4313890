"""Removing lines that an earlier document already has, in the same order."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.llm.arrow_text import flat_bytes, map_slices, mix, running_hash, span_hash, word_bounds
from cohortwise.llm.stored import possibly_in, stored

#: Fewer common words in a row than this stay where they are.
BLOCK_WORDS = 10
POSITIONS = T.ArrayType(T.IntegerType())


def longest_common_order(later: list[int], earlier: list[int]) -> list[int]:
    """Of lines paired by position, the positions in the later text of the longest list that keeps both orders.

    This is patience sorting: each pair goes on the first pile whose top isn't
    smaller, and points to the top of the pile before.
    """
    tops: list[int] = []
    piles: list[int] = []
    behind = [-1] * len(later)
    order = sorted(range(len(later)), key=lambda k: (later[k], -earlier[k]))
    for k in order:
        pile = bisect_left(tops, earlier[k])
        behind[k] = piles[pile - 1] if pile else -1
        tops[pile: pile + 1] = [earlier[k]]
        piles[pile: pile + 1] = [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(later[k])
        k = behind[k]
    return out[::-1]


@F.pandas_udf(POSITIONS)
def aligned(pairs: pd.Series) -> pd.Series:
    """Positions in the later text of the lines that align with the earlier one."""
    return pairs.map(lambda ps: longest_common_order([p["at"] for p in ps], [p["first_at"] for p in ps]))


def blocks(found: list[dict], least: int) -> Iterator[list[dict]]:
    """Join lines with at most blank ones between them to blocks, and leave out those with too few words."""
    block: list[dict] = []
    for line in [*{x["at"]: x for x in sorted(found, key=lambda x: x["at"])}.values(), None]:
        if block and (line is None or line["at"] != block[-1]["at"] + 1):
            if sum(x["words"] for x in block) >= least:
                yield block
            block = []
        if line is not None:
            block.append(line)


@F.pandas_udf(T.BooleanType())
def could_go(found: pd.Series, least: pd.Series) -> pd.Series:
    """Whether the lines hold a block that is long enough."""
    return pd.Series([any(True for _ in blocks(f, n)) for f, n in zip(found, least)], index=found.index, dtype=bool)


@F.pandas_udf(POSITIONS)
def long_blocks(found: pd.Series, least: pd.Series) -> pd.Series:
    """Positions of the neighbouring lines that hold enough words together, and of the blank lines between them."""
    return pd.Series([[k for block in blocks(f, n) for k in range(block[0]["line"], block[-1]["line"] + 1)] for f, n in zip(found, least)], index=found.index, dtype=object)


def line_keys(docs: DataFrame) -> DataFrame:
    """A row for each line with words, and one for each two of them in a row. docs: doc and text.

    at numbers the lines with words, line all lines. next_line and next_words are
    those of a pair's second line, and null for single lines. Equal lines or pairs
    have equal keys if they are the same occurrence, counted from the text's start.
    """
    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            data, offsets = flat_bytes(batch.column("text"))
            breaks = np.flatnonzero(data == ord("\n"))
            starts, ends = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(offsets[1:], breaks))
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
            line = np.arange(len(text)) - np.searchsorted(text, text)
            begins = word_bounds(data, offsets)[0]
            words = np.searchsorted(begins, ends) - np.searchsorted(begins, starts)
            real = words > 0
            text, line, words = text[real], line[real], words[real]
            hashes = span_hash(running_hash(data), starts[real], ends[real])
            n = len(text)
            first = np.flatnonzero(text[1:] == text[:-1])
            of = np.append(np.arange(n), first)
            keys = np.append(hashes, mix(hashes[first] * np.uint64(3) + hashes[first + 1]))
            order = np.lexsort((of, keys, text[of]))
            new = np.ones(len(of), bool)
            new[1:] = (keys[order][1:] != keys[order][:-1]) | (text[of][order][1:] != text[of][order][:-1])
            place = np.arange(len(of))
            nth = np.empty(len(of), np.uint64)
            nth[order] = place - np.maximum.accumulate(np.where(new, place, 0))
            single = place < n
            after = np.minimum(of + 1, n - 1)
            return pa.record_batch({
                "doc": batch.column("doc").take(pa.array(text[of])), "key": pa.array(mix(keys + nth).view(np.int64)),
                "at": pa.array((of - np.searchsorted(text, text[of])).astype(np.int32)), "line": pa.array(line[of].astype(np.int32)),
                "words": pa.array(words[of].astype(np.int32)), "next_line": pa.array(line[after].astype(np.int32), mask=single),
                "next_words": pa.array(words[after].astype(np.int32), mask=single)})

        return each

    return map_slices(docs, make, f"doc {docs.schema['doc'].dataType.simpleString()}, key long, at int, line int, words int, next_line int, next_words int")


def repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = BLOCK_WORDS) -> DataFrame:
    """Which lines to delete: one row for each text with any, its key and their positions from 0.

    The text is aligned with the first document that holds each of its lines, and
    each two of them in a row, and all lines that both share take part. These
    partners grow with the number of lines, not with the square of a group.
    """
    job, least = "repeated_lines", F.lit(least_words)
    keys = stored(line_keys(df.select(document_key(id_col, text_col), F.col(text_col).alias("text"))), job)
    holders = keys.groupBy("key").agg(F.min("doc").alias("earlier"), F.count("*").alias("held")).where("held > 1").drop("held")
    common = keys.join(holders, "key").where("earlier < doc")
    line = lambda at, number, words: F.struct(at.alias("at"), F.col(number).alias("line"), F.col(words).alias("words"))
    alone = line(F.col("at"), "line", "words")
    lines = F.when(F.col("next_line").isNotNull(), F.array(alone, line(F.col("at") + 1, "next_line", "next_words"))).otherwise(F.array(alone))
    found = common.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list(lines))).alias("found"), F.collect_set("earlier").alias("earlier"))
    pairs = stored(found.where(could_go("found", least)).select("doc", F.explode("earlier").alias("earlier")), job)

    single = keys.where("next_line is null").select("doc", "key", "at", "line", "words")
    later = single.join(pairs.select("doc").distinct(), "doc", "left_semi").distinct().join(pairs, "doc")
    first = (single.join(pairs.select(F.col("earlier").alias("doc")).distinct(), "doc", "left_semi").distinct()
             .select(F.col("doc").alias("earlier"), "key", F.col("at").alias("first_at")))
    shared = later.join(first, ["earlier", "key"]).groupBy("doc", "earlier").agg(F.collect_list(F.struct("at", "first_at", "line", "words")).alias("shared"))
    matched = shared.select("doc", "shared", aligned("shared").alias("kept")).select(
        "doc", F.explode(F.filter("shared", lambda x: F.array_contains("kept", x["at"]))).alias("x"))
    return (matched.groupBy("doc").agg(F.collect_set(F.struct("x.at", "x.line", "x.words")).alias("found"))
            .select("doc", long_blocks("found", least).alias("gone")).where(F.size("gone") > 0))


def document_key(id_col: str, text_col: str):
    """Documents are told apart, and ordered, by id and then by text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc")


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """df with the lines deleted from text_col that an earlier document has in the same order.

    Earlier means a smaller id. Adds one column, line_counts, a struct of lines and
    removed; a column of df with that name is replaced. Null and empty texts stay as
    they are. A null id counts as the smallest. Rows with the same id and text are
    one document and lose the same lines; among rows with the same id and different
    texts, one is taken as the earlier. The deleted lines come from the input, not
    from what an earlier deletion left.
    """
    marks = stored(repeated_lines(df, id_col, text_col, **settings), "repeated_lines")
    lines = F.split(text_col, "\n")
    rows = df.drop("line_counts").select(F.struct("*").alias("row"), document_key(id_col, text_col), F.size(lines).alias("lines"))
    asked = possibly_in(rows, marks, "doc")
    touched = asked.where("possible").join(marks, "doc", "left")
    joined = touched.unionByName(asked.where("not possible"), allowMissingColumns=True).select("row.*", F.struct(
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed")).alias("line_counts"), F.col("gone").alias("_gone"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n"))
    return joined.withColumn(text_col, text).drop("_gone")
