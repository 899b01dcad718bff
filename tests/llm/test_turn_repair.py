import itertools
import random
import re

import pytest

from slowlens.llm import turn_repair
from slowlens.llm.turn_repair import apply_edits, faults_of, repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def every_repair(turns, faults):
    """The cheapest audit by trying all edits, with up to two inserted turns in each place."""
    best = None
    choices = [[d + i for d in ("K", "D", "Ru", "Ra") for i in ("", "u", "a", "ua", "au")] for _ in turns]
    for lead in ("", "u", "a", "ua", "au"):
        for edits in itertools.product(*choices):
            cost, audit, roles = 5 * len(lead), "I" * len(lead), lead
            for (role, _), fault, edit in zip(turns, faults, edits, strict=True):
                what, inserted = (edit[:2], edit[2:]) if edit[0] == "R" else (edit[0], edit[1:])
                if what != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"K": 0, "D": 2}.get(what, 1) + 5 * len(inserted) + (5 if fault == "truncated" and what != "D" else 0)
                audit += what[0] + "I" * len(inserted)
                roles += {"K": role[:1] or "?", "D": ""}.get(what, what[1:]) + inserted
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


def invented_turns(rng, count):
    """Made-up turns with wrong roles, blanks, repeats and cut sentences."""
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", ""], ["Yes.", "No! ", "Why", "", "\t", "So?"]
    return [(rng.choice(roles), rng.choice(texts) + ("" if rng.random() < 0.5 else rng.choice(["a.", "b.", "c"]))) for _ in range(count)]


def test_equals_trying_all_edits():
    rng = random.Random(5)
    for count in [0, 1, 2, 3] * 12:
        turns = invented_turns(rng, count)
        faults = faults_of(turns)
        assert repair(turns, faults) == every_repair(turns, faults), turns


def by_rows(turns, faults):
    """The cheapest audit of long conversations: all states after each turn, one turn after the other."""
    def inserted(best):
        for _ in range(4):
            for state, (cost, audit) in list(best.items()):
                after, way = turn_repair.NEXT[state][1], (cost + 5, audit + "I")
                best[after] = min(best.get(after, way), way)
        return best

    best = inserted({0: (0, "")})
    for (role, _), fault in zip(turns, faults, strict=True):
        ways = {}
        for state, (cost, audit) in best.items():
            for more, edit, after in turn_repair._edits(role[:1], fault, state):
                ways.setdefault(after, []).append((cost + more, audit + edit))
        best = inserted({state: min(found) for state, found in ways.items()})
    return min(best[s] for s in (0, 3) if s in best)


@pytest.mark.parametrize("part", [1, 5, 64])
def test_long_conversations_in_parts(monkeypatch, part):
    monkeypatch.setattr(turn_repair, "PART_TURNS", part)
    rng = random.Random(part)
    for count in (5, 30, 200):
        turns = invented_turns(rng, count)
        faults = faults_of(turns)
        cost, audit = repair(turns, faults)
        assert (cost, audit) == by_rows(turns, faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in apply_edits(turns, audit)))


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 3, "user", "Bye."), (1, 4, "assistant", "Bye."),
            (2, None, "system", "Be kind."), (2, 5, "user", "Hi"), (2, 5, "user", "Hi"), (3, 0, None, None),
            (None, 1, "assistant", "Well?"), (4, 0, "user", "x" * 2_000_000 + ".")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    asked = spark.createDataFrame([(1,), (2,), (3,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(frame, asked).collect()}
    assert set(got) == {1, 2, 3, 4, 9, None}
    figures = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert figures[1] == (1, 0, 0, 0, 0, 0, "KKKK")
    assert figures[2] == (0, 0, 1, 1, 1, 6, "DDD")
    assert figures[3] == (0, 1, 0, 0, 0, 2, "D")
    assert figures[9] == (0, 0, 0, 0, 0, 0, "") and got[9].repaired == []
    assert figures[None] == (0, 0, 0, 0, 0, 2, "D")
    assert figures[4] == (0, 0, 0, 0, 0, 2, "D")


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
