"""The conversation tree against dictionaries of all beginnings."""

import hashlib
import random
import re

from casewatch.llm.prefix_tree import conversation_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {key: [x for x in members if x[: len(key)] == key] for key in members}
    saved = {key: (len(ids) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0 for key, ids in members.items()}
    rows = []
    for key, ids in members.items():
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(key))))
        rows.append(
            (
                min(ids),
                len(key),
                min(members[key[:-1]]) if key else None,
                len(ids),
                sum(len(x) == len(key) + 1 for x in below[key]),
                sum(len(below[x]) == 1 for x in below[key]),
                sum(saved[x] for x in below[key]),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def check(spark, conversations):
    # A missing number comes first; missing roles and texts are written as nulls here and expected as empty.
    rows = [
        (conv_id, turn or None, role or None, text or None, "x")
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    random.Random(3).shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, found), key=str) == expected(conversations)


def test_tree_of_invented_conversations(spark):
    """Invented chat turns: shared beginnings, one whole conversation many times, turnless and very long ones."""
    pick = random.Random(2)
    turns = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "a\tb  c\n"), ("userh", "ello there"), ("user", "é 𝄞")]
    conversations = {i: [pick.choice(turns) for _ in range(pick.randint(0, 5))] for i in range(-50, 250)}
    conversations |= {i * 5_000: [turns[0], turns[3], turns[2]] for i in range(1, 60)}
    conversations[7] = [turns[i % 2] for i in range(300)]
    check(spark, conversations)


def test_few_or_no_conversations(spark):
    check(spark, {3: []})
    check(spark, {3: [("user", "one")], 2: []})
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(empty).count() == 0
    assert conversation_tree(empty, empty.select("conv_id")).count() == 0
