"""The prefix trie against one built turn by turn, with conversations over several column blocks."""

import hashlib
import random
from collections import defaultdict

from tendero.llm.prefix_trie import conversation_rows, prefix_trie, trie_report


def expected(conversations):
    """Nodes of the trie of ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        own = members[path]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        text = len(path[-1][1].encode()) if path else 0
        saved[path] = (len(own) - 1) * text + sum(saved[c] for c in children[path])
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(path))
        rows.append((own[0], len(path), members[path[:-1]][0] if path else None, len(own), len(children[path]),
                     leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_equals_a_trie_built_turn_by_turn(spark):
    # Made-up chats: few different turns, so that many prefixes are shared; one is very long.
    rng = random.Random(5)
    turns = [("user", "hola"), ("assistant", "sí"), ("user", ""), ("", "user"), ("use", "rhola")]
    chats = {i: [rng.choice(turns[:2 + i % 4]) for _ in range(rng.randint(0, 20))] for i in range(120)}
    chats |= {200 + i: chats[3] for i in range(300)} | {900: [turns[0]] * 2000, 901: [("user", "x" * 300_000)]}
    rows = [(c, n, r or None, t or None, 1.5) for c, found in chats.items() for n, (r, t) in enumerate(found)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost", 0.0)],
                                  "conv_id long, turn int, role string, text string, key double")
    ids = spark.createDataFrame([(c,) for c in [*chats, 7, None]], "conv_id long")
    assert sorted(map(tuple, trie_report(table, ids).collect()), key=str) == expected(chats)


def test_turn_order_and_empty_tables(spark):
    rows = [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    a, b = ("user", "a"), ("user", "b")
    assert sorted(map(tuple, trie_report(table).collect()), key=str) == expected({1: [b, a, a], 2: [b]})
    assert prefix_trie(conversation_rows(table.limit(0))).count() == 0
