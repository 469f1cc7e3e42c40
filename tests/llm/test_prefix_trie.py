"""Tree of shared beginnings against one built in plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from bomwise.llm import prefix_trie
from bomwise.llm.prefix_trie import SpillingQueue, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, extra=()):
    """Nodes of the whole tree as tuples in the order of the operator's columns."""
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    talks = {c: [] for c in extra}
    for row in sorted((r for r in rows if r[0] is not None), key=order):
        talks.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    members = {}
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(conv)
    children = {node: 0 for node in members}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        own = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += children[node] == 0
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def invented():
    rnd = random.Random(3)
    texts = ["", "é", "hello", "what is this", None]
    rows = [(c, t, rnd.choice(["user", "assistant", None]), rnd.choice(texts), "x") for c in range(150) for t in range(rnd.randint(1, 5))]
    rows += [(c, t, "user", "same", "x") for c in range(200, 260) for t in range(3)]
    rows += [(300, t, "user", "long", "x") for t in range(400)] + [(301, t, "user", "long", "x") for t in range(390)]
    return [*rows, *rows[:20], (5, None, "user", "first", "x"), (None, 1, "user", "no id", "x")]


@pytest.mark.parametrize("upper", [1, 4, 4096])
def test_trie_equals_plain_python(spark, monkeypatch, upper):
    monkeypatch.setattr(prefix_trie, "UPPER_NODES", upper)
    rows = invented()
    found = conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(7,), (900,), (None,)], "conv_id long"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_trie(rows, extra=(7, 900))


def test_empty_table_has_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_queue_gives_items_back_in_order_from_disk():
    rnd = random.Random(1)
    items = [(rnd.randint(0, 50), rnd.randint(0, 3)) for _ in range(3000)]
    queue = SpillingQueue(limit=100)
    for item in items:
        queue.push(item)
    back = {k: sorted(queue.pop_equal((k,))) for k in range(51)}
    assert [item for k in range(51) for item in back[k]] == sorted(items)
