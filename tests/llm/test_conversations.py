"""The prefix tree of conversations against a plain one."""

import hashlib
import random
from collections import defaultdict

import pytest

from txnflow.llm.conversations import conversation_tree, numbered_turns, prefix_tree


def plain_tree(conversations):
    """Nodes of the tree, for conversations as tuples of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, ids in members.items()
    )


def found_tree(tree):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in tree.collect())


@pytest.mark.parametrize(("part_turns", "most_cells"), [(2, 16), (3, 1 << 20), (1024, 1 << 20)])
def test_tree_of_random_conversations(spark, part_turns, most_cells):
    # Made-up turns that often agree; a few conversations are long copies.
    rng = random.Random(part_turns)
    made = {c: tuple((rng.choice("ua"), rng.choice(["é", "no", ""])) for _ in range(rng.randrange(7))) for c in range(60)}
    made |= {c: (("u", "same"),) * 20 for c in (4, 70, 9000)} | {c: (("u", "same"),) * 9 + (("a", str(c % 3)),) * 4 for c in (71, 72, 73, 74)}
    rows = [(c, k, *turn) for c, turns in made.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    members = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert found_tree(prefix_tree(turns, members, part_turns, most_cells)) == plain_tree(made)


def test_missing_values_ties_and_repeated_rows(spark):
    # Made-up turns: null comes first and counts as empty, equal turns go by role and text.
    rows = [(1, 1, "user", "b"), (1, None, None, None), (1, 1, "user", "a"), (2, 0, "", ""), (2, 5, "user", "a"), (2, 5, "user", "a"), (None, 0, "user", "x")]
    df = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    made = {1: (("", ""), ("user", "a"), ("user", "b")), 2: (("", ""), ("user", "a"), ("user", "a"))}
    assert found_tree(conversation_tree(df)) == plain_tree(made)
    assert conversation_tree(df.limit(0)).count() == 0
