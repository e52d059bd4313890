"""Toxicity scores from a classifier trained on confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.llm.arrow_text import map_slices, span_hash, words
from cohortwise.llm.stored import stored

#: Features are words and how words begin and end, hashed into so many weights.
WEIGHTS = 1 << 18
AFFIX = 4
#: About how many texts of each kind are learnt from.
TOXIC_TEXTS, UNLABELLED_TEXTS = 2_500, 8_000


def features(texts: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, end to end, and how many each text has; only those that kept marks, if given."""
    running, starts, ends, offsets = words(texts)
    affix = np.minimum(ends - starts, AFFIX)
    hashes = np.concatenate([span_hash(running, starts, ends), span_hash(running, starts, starts + affix) + np.uint64(1),
                             span_hash(running, ends - affix, ends) + np.uint64(2)]) % np.uint64(WEIGHTS)
    owners = np.tile(np.repeat(np.arange(len(texts)), np.diff(offsets)), 3)
    both = owners * WEIGHTS + hashes.astype(np.int64)
    both = np.unique(both if kept is None else both[kept[both % WEIGHTS]])
    return both % WEIGHTS, np.bincount(both // WEIGHTS, minlength=len(texts))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling(p: Column, u: Column, n: int, m: int) -> Column:
    """Whether a feature that p of n positive and u of m unlabelled texts have is clearly more common in positive ones: by a factor of 2 and 5 standard errors.

    Rare words that tell nothing would otherwise be learnt by heart.
    """
    both = (p + u + 1) / (n + m + 2)
    error = F.sqrt(both * (1 - both) * (1 / n + 1 / m))
    return (p / n > 2 * u / m) & (p / n - u / m > 5 * error)


def train(sets: list[tuple[np.ndarray, np.ndarray, int]], prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative positive-unlabelled risk of the logistic loss.

    sets: for the positive and for the unlabelled texts, the features to learn from
    that they have, the number of the text that has each, and how many texts there are.
    prior: the share of positive texts among the unlabelled. The risk of calling a
    negative text positive is that over all unlabelled texts less the positive
    ones' part in it. An estimate below zero means that the classifier has learnt
    the unlabelled texts by heart; it then counts as zero.
    """
    columns = np.append(np.unique(np.concatenate([found for found, _, _ in sets])), WEIGHTS)
    sets = [(np.searchsorted(columns, found), rows, n) for found, rows, n in sets]
    weights, mean, spread = (np.zeros(len(columns)) for _ in range(3))
    for step in range(1, steps + 1):
        p, u = (sigmoid(np.bincount(rows, weights[found], minlength=n) + weights[-1]) for found, rows, n in sets)
        # the loss of calling a text negative is -log(1 - s), whose slope in the output is s; that of calling it positive has slope s - 1
        negative = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        slopes = (np.full(len(p), -prior / len(p)), u / len(u)) if negative > 0 else (prior * (p - 1) / len(p), np.zeros(len(u)))
        slope = decay * weights
        slope[-1] = 0
        for (found, rows, _), by in zip(sets, slopes):
            slope += np.bincount(found, by[rows], minlength=len(columns))
            slope[-1] += by.sum()
        mean += 0.1 * (slope - mean)
        spread += 0.001 * (slope * slope - spread)
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    out = np.zeros(WEIGHTS + 1)
    out[columns] = weights
    return out


def _listed() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A task's function that puts the list of its features, `found`, in place of each text."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, counts = features(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(found, pa.int32()))
        return pa.record_batch({"row": batch.column("row"), "toxic": batch.column("toxic"), "drawn": batch.column("drawn"), "found": lists})

    return each


def learn(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          toxic_texts: int = TOXIC_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS) -> np.ndarray:
    """Train a classifier on a bounded sample of df's texts.

    labels: id_col and label_col, 1 for toxic and 0 for not; only the toxic rows'
    texts are used as labelled. The share of toxic rows stands for that of all
    texts. About so many texts of each kind are learnt from, chosen by their id's hash.
    Tasks find their features; only those that tell something are fetched.
    Without a toxic text the weights are zero, but for a bias that scores every text as 0.
    """
    never = np.zeros(WEIGHTS + 1)
    never[-1] = -np.inf
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    total, prior = known.agg(F.count("*"), F.avg("label")).first()
    if not prior:
        return never
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = (known.where("label = 1").where(drawn < int(1e6 * toxic_texts / (total * prior))).select("id").distinct()
              .limit(2 * toxic_texts).withColumn("toxic", F.lit(True)))
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    share = int(1e6 * unlabelled_texts / max(1, rows.count()))
    # chosen has 2 * toxic_texts rows at most
    texts = (rows.join(F.broadcast(chosen), "id", "left").withColumns({"toxic": F.coalesce("toxic", F.lit(False)), "drawn": drawn < share}).where("toxic or drawn")
             .select(F.monotonically_increasing_id().alias("row"), "text", "toxic", "drawn"))
    sample = stored(map_slices(texts, _listed, "row long, toxic boolean, drawn boolean, found array<int>").limit(4 * (toxic_texts + unlabelled_texts)), "toxicity")
    sizes = sample.agg(F.count_if("toxic"), F.count_if("drawn")).first()
    if not all(sizes):
        return never
    held = sample.select("row", "toxic", "drawn", F.explode("found").alias("feature"))
    kept = (held.groupBy("feature").agg(F.count_if("toxic").alias("p"), F.count_if("drawn").alias("u"))
            .where(telling(F.col("p"), F.col("u"), *sizes)).select("feature"))
    # a text has few of the features that tell something
    pairs = held.join(F.broadcast(kept), "feature").toArrow().sort_by([("row", "ascending"), ("feature", "ascending")])
    sets = []
    for kind, n in zip(("toxic", "drawn"), sizes):
        own = pairs.filter(pairs[kind])
        sets.append((own["feature"].to_numpy(), np.unique(own["row"].to_numpy(), return_inverse=True)[1], n))
    return train(sets, float(prior))


def scorer(weights: np.ndarray) -> Callable[[], Callable[[pa.Array], np.ndarray]]:
    """What makes a task's function from texts to their scores. Only weights other than zero are sent to it."""
    columns = np.flatnonzero(weights)
    values = weights[columns]

    def make() -> Callable[[pa.Array], np.ndarray]:
        table = np.zeros(WEIGHTS + 1)
        table[columns] = values

        def each(texts: pa.Array) -> np.ndarray:
            found, counts = features(texts, table[:-1] != 0)
            sums = np.bincount(np.repeat(np.arange(len(counts)), counts), table[found], minlength=len(counts))
            return sigmoid(sums + table[-1]) if np.isfinite(table[-1]) else np.zeros(len(counts))

        return each

    return make


def reject(df: DataFrame, weights: np.ndarray, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """df without the rows whose text scores `limit` or more. All columns stay, whatever their names."""
    new = scorer(weights)

    def make():
        scores = new()
        return lambda batch: batch.filter(pa.array(scores(batch.column(text_col)) < limit))

    return map_slices(df, make, df.schema, text_col)


def score(df: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each whole text from 0 to 1: one row per input row with id_col and score.

    A null text scores as an empty one. Other columns are left out, so their names
    can't clash; null and repeated ids pass through.
    """
    new = scorer(weights)

    def make():
        scores = new()
        return lambda batch: pa.record_batch({"id": batch.column("id"), "score": pa.array(scores(batch.column("text")))})

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_slices(rows, make, T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())])).withColumnRenamed("id", id_col)
