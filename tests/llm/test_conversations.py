"""Conversation repair against an exhaustive search. All chat turns here are made up for the tests."""

import random
from functools import lru_cache

from spark_features.llm.conversations import BLANK, DUPLICATE, TRUNCATED, Repairer, conversation_report, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and initials of the best repair, by trying every edit of every turn."""
    @lru_cache(None)
    def rest(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            found += [(c + 3, "I" + e) for c, e in (rest(i, r, inserted + 1) for r in FOLLOWS[last] if r != "s")]
        if i < len(turns):
            role, fault = turns[i]
            found += [(c + 4, "D" + e) for c, e in [rest(i + 1, last, 0)]]
            if fault not in (BLANK, DUPLICATE):
                cut = 3 if fault == TRUNCATED else 0
                for r in FOLLOWS[last]:
                    c, e = rest(i + 1, r, 0)
                    found += [(c + cut, "K" + e)] if r == role else []
                    found += [(c + cut + 3, "R" + e)] if r != "s" else []
        return min(found, default=(10**9, "~"))

    return rest(0, "", 0)


def repaired(turns):
    edits = []
    search = Repairer(lambda kind, turn, speaker: edits.append((kind, turn, speaker)))
    for i, (role, fault) in enumerate(turns):
        search.add(i, role, fault)
    return search.finish(), edits


def test_repairs_are_the_cheapest_and_first_of_equals():
    rng = random.Random(11)
    for _ in range(8000):
        turns = tuple((rng.choice("sua "), rng.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED])) for _ in range(rng.randint(0, 8)))
        cost, edits = repaired(turns)
        assert (cost, "".join(kind for kind, _, _ in edits)) == cheapest(turns)
        assert [turn for _, turn, _ in edits if turn is not None] == list(range(len(turns)))


def test_edits_are_final_long_before_the_end():
    seen = []
    search = Repairer(lambda kind, turn, speaker: seen.append(turn))
    for i in range(5000):
        search.add(i, "uaua a"[i % 6], None)
        assert i - len(seen) < 10


def test_faults_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there!"), (1, 2, "assistant", "Hello?"), (1, 4, "user", "Hi there!"), (1, 5, "user", "cut off"), (1, 6, "assistant", " \n"),
        (2, None, None, "Who says this?"), (2, 3, "assistant", None), (None, 1, "user", "No name."), (3, 1, "user", "One."), (3, 1, "user", "One."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    edits = repair_conversations(turns)
    got = [(r["turn"], r["fault"], r["edit"], r["new_role"]) for r in edits.where("conv_id = 1").collect()]
    assert got == [
        (0, None, "K", "system"), (1, None, "K", "user"), (2, None, "K", "assistant"), (4, "duplicate", "D", None), (5, "truncated", "D", None), (6, "blank", "D", None),
    ]
    report = {r["conv_id"]: r for r in conversation_report(edits).collect()}
    assert tuple(report[1])[1:8] == (1, 1, 1, 1, 1, 12, "KKKDDD")
    assert tuple(report[2])[1:8] == (0, 1, 0, 0, 1, 8, "DD")
    assert tuple(report[None])[1:8] == (0, 0, 0, 0, 0, 3, "KI")
    assert tuple(report[3])[1:8] == (0, 0, 1, 0, 1, 7, "KDI")
    assert conversation_report(repair_conversations(turns.where("false"))).count() == 0
