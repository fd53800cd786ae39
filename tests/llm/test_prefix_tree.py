"""The tree of shared beginnings against one built from whole sequences of turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderlens.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn int, role string, text string"
FORKS = "conv_id long, base_id long, head_turns int"


def tree(turns, forks):
    """All nodes, from every conversation's turns put together in full."""
    own = defaultdict(list)
    for conv_id, turn, role, text in turns:
        own[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {conv_id: [turn[1:] for turn in sorted(found)] for conv_id, found in own.items()}
    heads = {conv_id: (base, length) for conv_id, base, length in forks}
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(own):
        base, length = heads.get(conv_id, (None, 0))
        whole = tuple(own.get(base, [])[:length] + own[conv_id][length:])
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv_id)
        ends[whole].append(str(conv_id))
    nodes = []
    for node, found in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        nodes.append((
            found[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(found),
            sum(len(other) == len(node) + 1 for other in below),
            sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(",".join(ends[node]).encode()).hexdigest(),
        ))
    return sorted(nodes, key=str)


def check(spark, turns, forks):
    got = prefix_tree(spark.createDataFrame(turns, TURNS), spark.createDataFrame(forks, FORKS))
    assert sorted(map(tuple, got.collect()), key=str) == tree(turns, forks)


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_brute_force(spark, seed):
    """Made-up turns with nulls, repeated rows, repeated turn numbers and few different texts."""
    rng = random.Random(seed)
    turns = [
        (conv_id, rng.choice([None, turn, turn, turn]), rng.choice([None, "", "user", "user"]), rng.choice([None, "", "é", "hi", "ok"]))
        for conv_id in rng.sample(range(400), 120)
        for turn in range(rng.choice([1, 2, 4, 9]))
    ]
    turns += rng.sample(turns, 10)
    forks = [(c, c - c % 10, rng.randrange(6)) for c in range(400) if c % 7]
    check(spark, turns, forks)


def test_without_forks_and_with_clashing_columns(spark):
    turns = [(1, 0, "a", "x"), (2, 0, "a", "x"), (2, 1, "b", "y"), (3, 0, "", "ax")]
    check(spark, turns, [])
    clashing = spark.createDataFrame([(*row, 5, "z") for row in turns], TURNS + ", depth int, owner string")
    assert prefix_tree(clashing, spark.createDataFrame([], FORKS)).count() == 4


def test_only_conversations_left_without_turns(spark):
    """Both lose their only turn, and the conversation they would begin with does not exist."""
    check(spark, [(1, 0, "a", "x"), (2, 0, "a", "x")], [(1, 9, 3), (2, 9, 1)])


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS), spark.createDataFrame([], FORKS)).count() == 0
