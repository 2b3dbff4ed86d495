"""The trie of conversations against a restatement with dictionaries."""

import random
from collections import defaultdict

import pytest

from autobattle.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


@pytest.fixture
def many_shards(spark):
    """Keep small shuffles from being merged, so that nodes span shards."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        parent = min(members[node[:-1]]) if node else None
        rows.add((len(node), min(members[node]), parent, len(members[node]), len(children[node]), leaves[node], saved[node]))
    return rows


def test_totals_equal_those_of_a_plain_trie(many_shards):
    rng = random.Random(5)
    # Made-up turns: few texts, so that conversations share starts, and many whole copies.
    conversations = {
        i: tuple((rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "", "é" * 5])) for _ in range(rng.choice([1, 2, 3, 9])))
        for i in range(0, 600, 2)
    }
    conversations |= {i: (("user", "same"), ("assistant", "copy")) for i in range(1, 400, 2)}
    conversations |= {-7: (), 9_999: ()}
    rows = [(c, t, role, text or None, "x", None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = many_shards.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie(many_shards.createDataFrame([*rows, (None, 0, "user", "no id", "x", None)], SCHEMA), ids)
    nodes = trie.nodes.collect()
    assert len({r.node for r in nodes}) == len(nodes)
    got = {(r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes}
    assert got == plain_trie(conversations)
    depth = {r.node: r.depth for r in nodes}
    assert {r.conv_id: depth[r.node] for r in trie.ends.collect()} == {c: len(t) for c, t in conversations.items()}


def test_turns_are_ordered_and_repeated_rows_are_turns(spark):
    rows = [(1, 2, "user", "late"), (1, None, None, "first"), (1, 2, "user", "late"), (2, 5, None, "first")]
    trie = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in trie.nodes.collect()) == [
        (0, 1, 2, 5), (1, 1, 2, 5), (2, 1, 1, 0), (3, 1, 1, 0)
    ]


def test_no_conversations_give_no_nodes(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []


def test_the_queue_returns_entries_in_order_after_spilling():
    rng = random.Random(1)
    queue, kept = SpillingQueue(limit=10), []
    for _ in range(500):
        if rng.random() < 0.6 or not kept:
            kept.append((rng.randrange(50), rng.random()))
            queue.push(kept[-1])
        else:
            kept.sort()
            assert queue.least() == kept[0] and queue.pop() == kept.pop(0)
    assert queue.spills > 5
    assert [queue.pop() for _ in kept] == sorted(kept)
    assert queue.least() is None
