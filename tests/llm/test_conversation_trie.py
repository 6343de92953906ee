"""The conversation trie against a plain dictionary of beginnings.  All turns are made up."""

import hashlib
import random
import zlib

import pytest

from lookalike.llm import conversation_trie as trie


def brute_force(conversations):
    """conv_id -> list of (role, text) to the expected rows."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def rebuilt(rows):
    """The conversations that share their family's beginning."""
    own = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own.setdefault(conv, []).append((role or "", text or ""))
    out = {}
    for conv, turns in own.items():
        taken = zlib.crc32(str(conv).encode()) % 9
        out[conv] = own.get(conv - conv % 5, [])[:taken] + turns[taken:]
    return out


def made_up_turns():
    rng = random.Random(3)
    rows = []
    for conv in range(90):
        if conv % 10 == 0 and conv:
            continue  # a family without its first conversation
        n = rng.choice([1, 2, 3, 9, 12, 40])
        for turn in range(n):
            text = rng.choice([None, "", "é wörd", "same", "b"]) if turn > 2 else rng.choice(["hello", "hé"])
            rows.append((conv, turn, rng.choice(["user", None]) if turn else "user", text, 1, "clash"))
    rows += [(7, None, "user", "no number", 1, "x")] * 2  # a repeated row
    rows += [(500 + i, t, "user", "copy", 1, "x") for i in range(60) for t in range(3)]
    return rows


@pytest.mark.parametrize("shard_turns", [60, 10_000])
def test_every_node_matches_a_dictionary(spark, shard_turns):
    rows = made_up_turns()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, ids string")
    found = trie.build_trie(trie.share_beginnings(trie.turn_sequences(frame)), shard_turns)
    assert found.columns == list(trie.NODE_COLUMNS)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rebuilt(rows))


def test_turnless_and_missing_conversations(spark):
    # Conversation 1 takes all of its turns from conversation 0, which isn't there.
    frame = spark.createDataFrame([(1, 0, "user", "gone"), (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    found = trie.build_trie(trie.share_beginnings(trie.turn_sequences(frame))).collect()
    assert [tuple(r)[:7] for r in found] == [(1, 0, None, 1, 0, 1, 0)]
    assert trie.build_trie(trie.turn_sequences(frame.limit(0))).count() == 0


def test_a_long_conversation_does_not_widen_the_others(spark):
    long = [(1, t, "user", str(t % 7)) for t in range(3000)]
    rows = long + [(2, *r[1:]) for r in long[:2000]] + [(i, 0, "user", "hi") for i in range(3, 300)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = {(r["conv_id"], r["depth"]): r for r in trie.build_trie(trie.turn_sequences(frame)).collect()}
    assert len(nodes) == 3002
    assert nodes[1, 2000]["n_convs"] == 2 and nodes[1, 1]["saved_tokens"] == 2000
    assert nodes[3, 1]["saved_tokens"] == 296 * 2 and nodes[1, 0]["n_leaves"] == 2
