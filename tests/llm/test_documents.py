"""Document operators against brute-force versions over small made-up texts, odd rows included."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm import merged_transforms
from cohortwise.llm.bottom_k_groups import near_duplicates
from cohortwise.llm.merged_transforms import drop_repeated_bytes, repeated_windows
from cohortwise.llm.multiset_fingerprints import edited_neighbours, fingerprints, with_paragraphs, without_paragraphs
from cohortwise.llm.patience_lines import drop_repeated_lines, longest_common_order
from cohortwise.llm.positive_unlabelled import learn, score
from cohortwise.llm.suffix_tree_scores import LEAST_EACH, LEAST_GAIN, SHARES, packed, suffix_scores, unpacked


def sentence(rng, n):
    return " ".join(rng.choice(["ba", "ke", "li", "mo", "nu", "sa", "te"]) + rng.choice(["r", "n", "st", "lk"]) * rng.randint(1, 3) for _ in range(n))


@pytest.fixture(scope="module")
def copies(spark, odd_documents):
    """Made-up documents with exact and near copies, a star of copies of one text, shared passages, and the odd rows."""
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    passage, base = sentence(rng, 60), sentence(rng, 200).split()
    texts += [t + "\n" + passage for t in texts[:15]] + texts[3:9] + [passage * 3]
    for _ in range(40):
        words = list(base)
        words[rng.randrange(200)] = words[rng.randrange(200)] = "new"
        texts.append(" ".join(words))
    texts.append(" ".join(base))
    rows = spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    return rows.unionByName(odd_documents, allowMissingColumns=True).repartition(4).cache()


def texts_of(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def check_groups(docs, width, percent):
    sets, group = {}, {}
    for i, t in texts_of(docs.where("doc_id is not null")):
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k: k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
        group[i] = i
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates(docs, width, percent).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    return set(group.values())


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_find_every_link(copies, width, percent):
    check_groups(copies, width, percent)


def test_near_duplicates_link_texts_whose_smallest_hashes_differ(spark):
    """Made-up pairs with a similarity of 0.82 that share little among their smallest hash values."""
    texts = []
    for seed in (2265, 5713, 6157):
        rng = random.Random(seed)
        texts.append([f"w{rng.randrange(10 ** 6)}" for _ in range(400)])
        texts.append(list(texts[-1]))
        for at in rng.sample(range(5, 395, 10), 8):
            texts[-1][at] = f"new{at}"
    rows = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    assert check_groups(rows, 5, 80) == {0, 2, 4}


def test_near_duplicates_link_copies_that_left_their_centre(spark):
    """Copies of one made-up text with up to 12 edits, many of them edited further: links join some that are far from the text itself."""
    rng = random.Random(8)
    texts = [sentence(rng, 150).split()]
    for k in range(250):
        words = list(texts[0] if k < 150 else rng.choice(texts))
        for _ in range(rng.randint(1, 12 if k < 150 else 4)):
            at = rng.randrange(len(words))
            words[at: at + rng.randint(0, 2)] = [f"new{rng.randrange(500)}"] * rng.randint(0, 1)
        texts.append(words)
    rng.shuffle(texts)
    rows = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert 5 < len(check_groups(rows, 3, 85)) < 200


@pytest.mark.parametrize("most", [6000, 2])
def test_repeated_bytes_are_those_that_start_earlier(copies, monkeypatch, most):
    monkeypatch.setattr(merged_transforms, "MOST", most)
    length, seen, want = 40, set(), {}
    for i, t in sorted(set(texts_of(copies.where("doc_id is not null")))):
        data = t.encode()
        gone = set()
        for p in range(len(data) - length + 1):
            if data[p: p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(data[p: p + length])
        kept = bytes(b for p, b in enumerate(data) if p not in gone)
        want[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest())
    got = drop_repeated_bytes(copies, length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.where("doc_id is not null").collect()} == want
    assert [r.n_removed for r in got.where("doc_id is null").collect()] == [0]


def test_fingerprints_follow_paragraphs(spark):
    texts = {"both": "one two\nthree four five\nsix", "other order": "six\none two\nthree four five", "part": "six", "rest": "one two\nthree four five", "changed": "one two\nthree four\nsix"}
    rows = fingerprints(spark.createDataFrame([*texts.items()], "name string, text string"), ["name"], "text")
    wide = rows.groupBy().pivot("name", [*texts]).agg(F.first("fingerprint"))
    both, part, rest = F.col("both"), F.col("part"), F.col("rest")
    assert wide.select(both == F.col("other order"), with_paragraphs(part, rest) == both, without_paragraphs(both, part) == rest, both != F.col("changed")).first()[:] == (True,) * 4


def test_edited_texts_and_neighbours(copies):
    rows = sorted(set(texts_of(copies.where("doc_id is not null"))))
    got = edited_neighbours(copies.where("doc_id is not null").dropDuplicates(["doc_id"]), parts=3).collect()
    by_id, by_text = {r.doc_id: r for r in got}, {}
    for k, (i, t) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        edited = t[:len(t) - len(t) // 2] + following[:len(t) // 2]
        assert (by_id[i].n_chars, by_id[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert (by_id[i].near_edited == 1) == (edited == t) or len(t) < 2
        by_text.setdefault(t, set()).add(by_id[i].fingerprint)
    assert all(len(f) == 1 for f in by_text.values()) and len(set.union(*by_text.values())) == len(by_text)
    unrelated = [r for r in got if 100 <= r.doc_id < 160 and r.n_chars > 100]  # to their neighbours
    assert sum(r.near_edited > r.near_next for r in unrelated) > 0.95 * len(unrelated)


def test_alignment_keeps_both_orders():
    rng = random.Random(1)
    for _ in range(50):
        earlier = [rng.randrange(8) for _ in range(8)]
        kept = longest_common_order([*range(8)], earlier)
        chosen = [[earlier[k] for k in range(8) if s >> k & 1] for s in range(256)]
        best = max(len(c) for c in chosen if c == sorted(set(c)))
        assert len(kept) == best and all(earlier[a] < earlier[b] for a, b in zip(kept, kept[1:]))


def test_repeated_lines_go_from_the_later_document(spark):
    a, b, c = (sentence(random.Random(k), 12) for k in range(3))
    rows = [(1, f"{a}\n{b}\nown line"), (2, f"first\n{a}\n{b}\nlast"), (3, f"{a}\n\nshort\n{c}"), (4, "short\nown line"), (None, "x"), (6, None), (7, ""), (8, b), (8, b)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").withColumn("gone", F.lit(1)))
    assert Counter((r.doc_id, r.text, r.line_counts.removed, r.gone) for r in got.collect()) == Counter([
        (1, rows[0][1], 0, 1), (2, "first\nlast", 2, 1), (3, f"\nshort\n{c}", 1, 1), (4, "short\nown line", 0, 1),
        (None, "x", 0, 1), (6, None, 0, 1), (7, "", 0, 1), (8, "", 1, 1), (8, "", 1, 1)])


def test_later_copies_lose_all_lines(spark):
    """Made-up texts: one repeats lines, one has the lines of the first in another order."""
    a, b, c = (sentence(random.Random(k), 12) for k in range(3))
    texts = [f"{b}\n{a}", f"{a}\n{b}", f"{a}\n{b}", f"{c}\nrefrain\n{a}\nrefrain\n{c}", f"{c}\nrefrain\n{a}\nrefrain\n{c}"]
    got = drop_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.line_counts.removed for r in got.collect()} == {0: 0, 1: 1, 2: 2, 3: 1, 4: 5}


def test_frequent_lines_keep_their_order_too(spark):
    """Made-up texts: the last one has two lines in another order than the 1,100 before it."""
    a, b = (sentence(random.Random(k), 12) for k in range(2))
    rows = spark.createDataFrame([(k, f"{a}\nown {k}\n{b}" if k < 1100 else f"{b}\nown {k}\n{a}") for k in range(1101)], "doc_id long, text string")
    assert [r.removed for r in drop_repeated_lines(rows).orderBy("doc_id").select("line_counts.removed").collect()] == [0, *[2] * 1099, 1]


def test_swapped_blocks_keep_one(spark):
    """Made-up documents: the second has both blocks of the first in the other order, the third in the same order."""
    a, b = (["\n".join(f"{w} line {k} of a block with ten words or more" for k in range(n)) for w, n in (("first", 2), ("second", 3))])
    rows = spark.createDataFrame([(1, f"{a}\nmiddle\n{b}"), (2, f"{b}\nother words\n{a}"), (3, f"{a}\nnew\n{b}")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(rows).collect()}
    assert got == {1: f"{a}\nmiddle\n{b}", 2: f"other words\n{a}", 3: "new"}


def tree_scores(texts, learnt, base):
    """Log10 probabilities under a suffix tree held in plain dictionaries. texts: each one's tokens; learnt: which count."""
    chance = {(t, i): base[w] for t, ws in enumerate(texts) for i, w in enumerate(ws)}
    texts, growing, length, seen = [("start", *ws) for ws in texts], set(chance), 1, {}
    while growing:
        places = {}
        for t, i in growing:
            if i + 1 >= length:
                places.setdefault(texts[t][i + 1 - length: i + 1], []).append((t, i))
        growing = set()
        for context, found in places.items():
            after = Counter(texts[t][i + 1] for t, i in found if learnt[t])
            n = seen[context] = sum(after.values())
            if n < 2 or n == seen.get(context[1:]):
                continue
            gains = {s: sum(math.log((1 - s) * (after[texts[t][i + 1]] - 1) / (n - 1) / chance[t, i] + s) for t, i in found if learnt[t]) for s in SHARES}
            s = max(gains, key=gains.get)
            if gains[s] >= max(LEAST_GAIN, LEAST_EACH * n):
                for t, i in found:
                    chance[t, i] = (1 - s) * after[texts[t][i + 1]] / n + s * chance[t, i]
                growing.update(found)
        length += 1
    return [sum(math.log10(chance[t, i]) for i in range(len(ws) - 1)) for t, ws in enumerate(texts)], length


def test_suffix_scores(copies):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = copies.where("doc_id is not null")
    words = [(i, (*t.encode().lower().split(), None)) for i, t in texts_of(docs)]
    is_held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, ws in words if not is_held(i) for w in ws)
    total = sum(counts.values())
    got = {r.doc_id: r for r in suffix_scores(docs, held).collect()}
    for i, ws in words:
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (is_held(i), len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws))
    base = {w: (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)) for _, ws in words for w in ws}
    expected, length = tree_scores([ws for _, ws in words], [not is_held(i) for i, _ in words], base)
    assert length > 4  # the texts call for contexts of more than two words
    assert [got[i].score for i, _ in words] == pytest.approx(expected, rel=1e-5)
    assert sum(r.score for r in got.values() if r.held_out) > sum(r.base_score for r in got.values() if r.held_out)


def test_small_counts_take_few_bytes():
    small = np.random.default_rng(3).integers(0, 200, 1000)
    assert packed(small) == packed(small.astype(np.uint8))
    for values in (small, np.array([-5, 200, 70_000]), np.array([2 ** 63], np.uint64), np.zeros(0, np.int64)):
        assert unpacked(packed(values), len(values), values.dtype.str).tolist() == values.tolist()


def test_suffix_scores_keep_only_the_last_tables(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        docs = spark.createDataFrame([(k, "made up for the test: one two three four five six " * 5) for k in range(20)], "doc_id long, text string")
        assert suffix_scores(docs, F.lit(False)).count() == 20
    finally:
        spark.sparkContext.setCheckpointDir(before.rsplit("/", 1)[0])
    assert len(list(tmp_path.glob("*/cohortwise/suffix_tree/*"))) == 2  # the texts and their scores, whatever the number of steps


def test_repeated_windows_of_many_and_few_passes():
    """Made-up segments with more than 65,536 different codes."""
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 90_000).astype(np.uint8)
    data[60_000:60_300] = data[:300]
    for length in (20, 28, 100):
        positions, interval = repeated_windows(data, np.full(300, 300), length)
        same = positions[np.flatnonzero(np.bincount(interval)[interval] > 1)]
        assert sorted(same) == [*range(301 - length), *range(60_000, 60_301 - length)]


def test_toxicity_on_held_out_texts(spark, odd_documents):
    """The insults are made up."""
    rng = random.Random(2)
    rows = [(k, sentence(rng, 40) + (" you zork" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = learn(df, df.where("doc_id < 1500"))
    wrong = score(df, weights).join(df, "doc_id").where("doc_id >= 1500 and (score >= 0.5) <> (toxic = 1)").count()
    assert wrong < 15
    assert score(odd_documents, weights).where("score between 0 and 1").count() == odd_documents.count()
    assert score(df, learn(df, df.where("toxic = 0"))).where("score > 0").isEmpty()


def test_learning_toxicity_fetches_no_texts(spark, monkeypatch):
    """The insults are made up."""
    rng = random.Random(4)
    rows = [(k, sentence(rng, 100) + (" you zork" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fetched, fetch = [], type(df).toArrow
    monkeypatch.setattr(type(df), "toArrow", lambda self: fetched.append(fetch(self)) or fetched[-1])
    assert np.count_nonzero(learn(df, df)) > 1
    assert 0 < sum(t.nbytes for t in fetched) < sum(len(t) for _, t, _ in rows) / 10


def test_no_documents(no_documents):
    assert not near_duplicates(no_documents).collect()
    assert not drop_repeated_bytes(no_documents).collect()
    assert not edited_neighbours(no_documents).collect()
    assert not drop_repeated_lines(no_documents).collect()
    assert not suffix_scores(no_documents, F.lit(False)).collect()
