"""The prefix tree against one built turn by turn."""

import hashlib
import random

from tickwise.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, shared int"


def nodes_by_walk(conversations):
    """Every node's row, from a dictionary of id to (role, text) turns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        inner = {other[:-1] for other in members if other}
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
            sum((len(members[other]) - 1) * len((other[-1][1] or "").split()) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, conversations, **options):
    # Made-up turns; numbers start with null, which goes first.
    turns = [
        (i, place or None, role, text, "x", 1) for i, own in conversations.items() for place, (role, text) in enumerate(own)
    ]
    random.shuffle(turns)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_nodes(spark.createDataFrame(turns, SCHEMA), ids, **options).collect()), key=str)


def test_nodes_equal_a_walk(spark):
    random.seed(5)
    turn = lambda: (random.choice(["user", "bot"]), random.choice(["", "a", "b b", "c\tc  c"]))
    conversations = {i: [turn() for _ in range(random.choice([0, 1, 2, 3, 6]))] for i in range(300)}
    # Made-up crowds: many equal conversations, and many that differ only after a long common beginning.
    conversations |= {i: conversations[4] + [("user", "a")] * 3 for i in range(9000, 9100)}
    conversations |= {i: [("user", "b b")] * 9 + [("bot", f"{i}")] for i in range(400, 460)}
    expected = nodes_by_walk(conversations)
    assert found(spark, conversations) == expected
    assert found(spark, conversations, shard_sequences=7) == expected


def test_odd_conversations(spark):
    assert found(spark, {}) == []
    assert found(spark, {7: [], 3: []}) == nodes_by_walk({7: [], 3: []})
    missing = spark.createDataFrame([(1, 0, None, None, "x", 1), (2, 0, "", "", "x", 1), (None, 0, "a", "b", "x", 1)], SCHEMA)
    assert [(r.depth, r.n_convs) for r in prefix_trie.prefix_nodes(missing).orderBy("depth").collect()] == [(0, 2), (1, 2)]


def test_slots_are_never_shared():
    random.seed(6)
    rows = sorted({tuple(random.choices(range(40), k=random.randint(0, 5))) for _ in range(3000)})
    trie = prefix_trie.pack_trie([list(row) for row in rows])
    slots = {}
    for row in rows:
        walk = trie.walk(list(row))
        assert len(walk) == len(row) + 1
        for depth, slot in enumerate(walk):
            assert slots.setdefault(slot, row[:depth]) == row[:depth]
    assert trie.walk([99]) == [0]
    assert len(trie.check) < 8 * len(slots)
