import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from convoy.llm import conversations
from convoy.llm.parentheses import Parentheses, interval_minima

TURNS = "conv_id long, turn long, role string, text string, depth string, shared string"


def test_parentheses_close_where_a_stack_closes_them():
    rng = np.random.default_rng(1)
    for n in (1, 2, 40, 3000):
        text, stack, closed, left = [], [], {}, n
        while left or stack:
            if left and (not stack or rng.random() < 0.52) and not (text and not stack):
                stack.append(len(text))
                text.append("(")
                left -= 1
            elif len(stack) > 1 or not left:
                closed[stack.pop()] = len(text)
                text.append(")")
        opened = np.array(sorted(closed))
        assert Parentheses(opened).closed().tolist() == [closed[i] for i in opened.tolist()]


def test_interval_minima():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1000, 200)
    first = rng.integers(0, 200, 500)
    size = np.array([rng.integers(1, 201 - a) for a in first])
    assert interval_minima(values, first, size).tolist() == [values[a:a + n].min() for a, n in zip(first, size)]


def plain_nodes(turns, ids=()):
    """The same nodes from a dictionary of all beginnings."""
    own = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, all_ in own.items():
        path = tuple((r, t) for _, _, r, t in sorted(all_))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
                  for p, m in members.items())


@pytest.mark.parametrize("shard_turns", [1, 7, 1_000_000])
def test_nodes_match_a_plain_tree_however_it_is_cut(spark, shard_turns):
    rng = np.random.default_rng(5)
    # Made-up turns: few different ones, so that beginnings are shared; a third of all conversations are equal.
    turns = [(c, t, "user", "same words here", "x", "y") for c in range(60) for t in range(3)]
    turns += [(c, int(t), ["user", None][t % 2], ["a", "b c", None, "a  d\n"][rng.integers(4)], "x", "y")
              for c in range(60, 180) for t in range(rng.integers(0, 6))]
    turns += [(500, t, "user", f"long {t // 50}", None, None) for t in range(400)]
    turns += [(501, None, "user", "first", None, None), (501, 0, "user", "second", None, None)]
    ids = [(i,) for i in range(200)]
    found = conversations.shared_beginnings(spark.createDataFrame(turns, TURNS).repartition(5),
                                            spark.createDataFrame(ids, "conv_id long"), shard_turns)
    rows = sorted((tuple(r) for r in found.collect()), key=lambda r: (*r[:2], r[2] or 0, r[3:]))
    assert rows == sorted(plain_nodes(turns, [i for i, in ids]), key=lambda r: (*r[:2], r[2] or 0, r[3:]))


def test_no_conversations(spark):
    assert conversations.shared_beginnings(spark.createDataFrame([], TURNS)).count() == 0
