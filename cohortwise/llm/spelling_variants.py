"""Spelling variants: rare words one letter away from a much more frequent one.

Words are looked up in two tries, one of words and one of reversed words. A state is
a place in a word, a node of the trie and the number of edits so far; each level of
a trie is one join of all states with the table of its edges. One edit leaves the
first or the last three letters of a word of six alone, so the tries begin below
these, and edits are tried only in the second half of a word, where few words share
a node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrow_text import slices
from cohortwise.llm.stored import stored

WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT, TIMES_AS_FREQUENT = 6, 5, 5
#: Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 300_000
#: Letters above the tries' roots.
_ROOT = 3
#: Bits, in parts of 64, that sum up which endings of words lie below a node.
_BITS = 256


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """word and n: how often each run of letters of at least that length occurs, with A-Z lower-cased. A null text has none."""
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                if text:
                    seen.update(pattern.findall(text.encode(errors="surrogatepass").lower().decode(errors="surrogatepass")))
            if len(seen) > WORDS_AT_ONCE:
                yield _counts(seen)
                seen.clear()
        yield _counts(seen)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def _letter(word: str, at: str) -> Column:
    """The letter at a place counted from 0, and an empty string after the last."""
    return F.substring(word, F.col(at) + 1, F.lit(1))


def _ending(key: str, at: Column) -> Column:
    """The bit of what is left of a word from a place counted from 0."""
    return F.pmod(F.xxhash64(F.substring(key, at + 1, F.length(key))), F.lit(_BITS)).cast("int")


def _edges(keys: DataFrame) -> DataFrame:
    """One row per node and letter that follows it: the node it leads to, the only word below that, if there is one alone, and the bits of all endings below.

    A word's end counts as an empty letter.
    """
    places = keys.select("side", "key", F.explode(F.sequence(F.lit(_ROOT), F.length("key"))).alias("depth"))
    steps = places.select("depth", F.xxhash64("side", F.left("key", F.col("depth"))).alias("node"), F.xxhash64("side", F.left("key", F.col("depth") + 1)).alias("child"),
                          _letter("key", "depth").alias("letter"), "key", _ending("key", F.col("depth") + 1).alias("bit"))
    one = F.lit(1).cast("long")
    below = [F.coalesce(F.bit_or(F.when(F.floor(F.col("bit") / 64) == k, F.expr("shiftleft(1L, bit % 64)"))), one - 1) for k in range(_BITS // 64)]
    return steps.groupBy("depth", "node", "letter").agg(F.first("child").alias("child"), F.when(F.count("*") == 1, F.min("key")).alias("only"), F.array(*below).alias("below"))


def near_words(words: DataFrame) -> DataFrame:
    """word and near: all pairs, both ways round, that differ by one inserted, deleted or replaced letter.

    words: distinct words (column word) of at least six letters.
    """
    both = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("key")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("key"))))
    keys = words.select(both.alias("k")).select("k.side", "k.key")
    edges = stored(_edges(keys), "edges")
    states = keys.select("side", "key", F.lit(_ROOT).alias("at"), F.xxhash64("side", F.left("key", F.lit(_ROOT))).alias("node"), F.lit(0).alias("edits"))
    found, depth = None, _ROOT
    while True:
        at = F.col("at")
        asked = states.select("*", _letter("key", "at").alias("next"), F.substring("key", at + 2, F.lit(1)).alias("second"), *[_ending("key", at + k).alias(f"ending{k}") for k in range(3)])
        here, may_edit = F.col("letter"), (F.col("edits") == 0) & (at >= F.floor(F.length("key") / 2))

        def fits(letters: int) -> Column:
            bit = F.col(f"ending{letters}")
            return F.getbit(F.get("below", F.floor(bit / 64).cast("int")), bit % 64) == 1

        kinds = [(1, F.col("edits"), (here == F.col("next")) & ((F.col("edits") == 0) | fits(1))),
                 (1, F.lit(1), may_edit & (here != F.col("next")) & (here != "") & (F.col("next") != "") & fits(1)),  # replaced
                 (0, F.lit(1), may_edit & (here != "") & fits(0)),  # inserted
                 (2, F.lit(1), may_edit & (here == F.col("second")) & (F.col("next") != "") & fits(2))]  # left out
        possible = reduce(Column.__or__, [where for *_, where in kinds])
        moves = F.array(*[F.when(where, F.struct((at + letters).alias("at"), edits.alias("edits"))) for letters, edits, where in kinds])
        moved = (asked.join(edges.where(F.col("depth") == depth), "node").where(possible)
                 .select("side", "key", "letter", "child", "only", F.explode(moves).alias("to")).where("to is not null"))
        rest_fits = F.substring("only", F.lit(depth + 2), F.length("only")) == F.substring("key", F.col("to.at") + 1, F.length("key"))
        kept = moved.where(F.when(F.col("only").isNull(), True).otherwise((F.col("to.edits") == 1) & rest_fits))
        kept = stored(kept.select("side", "key", F.col("child").alias("node"), "only", "to.at", "to.edits"), "states")
        ends = kept.where("only is not null").select("side", "key", "only")
        found = ends if found is None else found.unionByName(ends)
        states, depth = kept.where("only is null").drop("only"), depth + 1
        if states.isEmpty():
            break
    word = lambda c: F.when(F.col("side") == 0, F.col(c)).otherwise(F.reverse(c))
    return found.select(word("key").alias("word"), word("only").alias("near")).where("word <> near").distinct()


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Each frequent word of all texts with the word that it is probably a variant of.

    Words are runs of Latin letters with A-Z lower-cased, of least_length letters (six
    or more) and least_count occurrences. word; n: its occurrences; n_near: words one
    letter away; form: the most frequent of these (of equally frequent ones the first
    in code-point order) if it is at least `times` as frequent, else null; form_n: its
    occurrences; root: the last word reached by going from form to form, the word
    itself if it has none. Null texts have no words; repeated rows count again.
    """
    if least_length < 2 * _ROOT:
        raise ValueError(f"words need at least {2 * _ROOT} letters")
    words = stored(count_words(docs, least_length).where(F.col("n") >= least_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    rows = stored(words.join(best, "word", "left").select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                          F.when(is_form, -F.col("best.less")).alias("form_n")), "words")
    return rows.join(_roots(rows.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to. Each round doubles the steps taken, and forms grow more frequent, so there are few."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        both = stored(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        steps = both.drop("further")
        if both.where("further is not null").isEmpty():
            return steps
