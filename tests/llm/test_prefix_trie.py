"""The trie of conversations against a version that lists every beginning. All chat turns are made up."""

import hashlib
import random

import numpy as np
import pytest

from cohortwise.llm.perfect_slots import perfect_slots
from cohortwise.llm.prefix_trie import SEGMENT, number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def trie_of(sequences):
    """Nodes by (smallest member, depth), from {conv_id: [(role, text), ...]}."""
    nodes = {}
    for conv_id in sorted(sequences):
        turns = sequences[conv_id]
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, totals = {}, {}
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(nodes, key=len, reverse=True):
        below = children.get(node, [])
        words = len(node[-1][1].encode().split()) if node else 0
        totals[node] = (sum(totals[c][0] for c in below) or 1, sum(totals[c][1] for c in below) + (len(nodes[node]) - 1) * words)
    ends = {node: ",".join(str(c) for c in members if len(sequences[c]) == len(node)) for node, members in nodes.items()}
    return {(m[0], len(node)): (nodes[node[:-1]][0] if node else None, len(m), len(children.get(node, [])), *totals[node], hashlib.sha256(ends[node].encode()).hexdigest())
            for node, m in nodes.items()}


def found(df):
    rows = df.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


def test_every_node_of_random_conversations(spark):
    rng = random.Random(4)
    sequences = {}
    for c in range(400):
        turns = list(sequences[rng.randrange(c)][:rng.randint(0, 6)]) if c else []
        sequences[c] = turns + [(rng.choice(["user", "bot"]), " ".join(["hi"] * rng.randint(0, 4))) for _ in range(rng.randint(0, 5))]
    long = [("user", f"line {k}") for k in range(3 * SEGMENT)]
    sequences |= {900: long, 901: long[:2 * SEGMENT] + [("bot", "other end")], 902: long, 903: long[:SEGMENT], 904: long[:SEGMENT - 1], 905: long[1:]}
    rows = [(c, k, role, text, "clash") for c, turns in sequences.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)) == trie_of(sequences)


def test_odd_turns(spark):
    """Nulls come first or count as empty, repeated rows are turns of their own, and rows without a conversation are left out."""
    rows = [(1, 2, None, "b", ""), (1, None, "user", None, ""), (2, 0, "user", "", ""), (2, 5, "", "b", ""), (2, 5, "", "b", ""), (None, 1, "user", "x", ""), (3, 0, None, None, None)]
    sequences = {1: [("user", ""), ("", "b")], 2: [("user", ""), ("", "b"), ("", "b")], 3: [("", "")]}
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie(turns)) == trie_of(sequences)
    assert [(r.conv_id, r.position) for r in number_turns(turns).orderBy("conv_id", "position").collect()] == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1)]
    assert not prefix_trie(turns.where("false")).collect()


@pytest.mark.parametrize("n, distinct", [(0, 1), (1, 1), (50_000, 9_000), (3_000, 2)])
def test_slots_are_minimal_and_perfect(n, distinct):
    picks = np.random.default_rng(n).integers(0, distinct, n).astype(np.uint64)
    high, low = picks // np.uint64(7), picks % np.uint64(7)  # many digests agree in one half
    slots, used = perfect_slots(high, low)
    pairs = set(zip(picks.tolist(), slots.tolist()))
    assert len(pairs) == len(set(picks.tolist())) == used == len(set(slots.tolist()))
    assert not n or slots.max() == used - 1
