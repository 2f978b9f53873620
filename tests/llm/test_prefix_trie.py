"""The prefix trie against one built turn by turn in plain Python, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pathframe.llm.jobs import conversation_trie, id_digests
from pathframe.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, parent string, n string"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, said in chats.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
        ends[tuple(said)].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node],
             saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, ids in members.items()}


def table(spark, chats):
    rows = [(k, turn, role, text, "x", "y", "z") for k, said in chats.items() for turn, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k,) for k in chats], "conv_id long")


@pytest.mark.parametrize("longest", [1, 2, 5, 17])
def test_nodes_equal_those_built_turn_by_turn(spark, longest):
    draw = random.Random(longest)
    chats = {k * 3: [(draw.choice("ab"), draw.choice(["", "yes", "no no", "x " * 40])) for _ in range(draw.randint(0, longest))]
             for k in range(120)}
    chats[1] = [("a", "yes")] * longest
    chats |= {5000 + k: chats[3] for k in range(40)}  # one conversation that many repeat
    found = conversation_trie(*table(spark, chats)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_trie(chats)


def test_nulls_count_as_empty_and_null_turns_come_first(spark):
    rows = [(1, 0, "user", None), (1, None, None, "hello"), (2, 3, "", "hello"), (2, 4, "user", ""), (None, 0, "user", "lost")]
    found = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {tuple(r) for r in found} == plain_trie({k: [("", "hello"), ("user", "")] for k in (1, 2)})


def test_no_conversations_give_no_nodes_and_turnless_ones_only_a_root(spark):
    none, ids = table(spark, {})
    assert prefix_trie(none, ids).nodes.count() == 0
    none, ids = table(spark, {7: [], 4: []})
    assert {tuple(r) for r in conversation_trie(none, ids).collect()} == plain_trie({7: [], 4: []})


def test_members_end_at_the_node_with_their_key(spark):
    chats = {1: [("a", "x")], 2: [("a", "x"), ("b", "y")], 3: [("a", "x")]}
    trie = prefix_trie(*table(spark, chats))
    ends = trie.members.withColumnRenamed("conv_id", "member").join(trie.nodes, "ending").collect()
    assert {(r.member, r.depth, r.conv_id) for r in ends} == {(1, 1, 1), (3, 1, 1), (2, 2, 2)}


def test_digests_run_over_ids_in_order_whatever_the_blocks(spark):
    ids = [*range(95, 130), 7, 100000]
    rows = spark.createDataFrame([(1, 2, k) for k in ids] + [(1, 3, 9)], "e1 long, e2 long, conv_id long")
    want = {2: sorted(ids), 3: [9]}
    for r in id_digests(rows, block=10).collect():
        assert r.digest == hashlib.sha256(",".join(map(str, want[r.e2])).encode()).hexdigest()
