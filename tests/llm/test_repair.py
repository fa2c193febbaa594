"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from tailpipe.llm import repair
from tailpipe.llm.repair import cheapest, parse, repair_conversations, turn_cell

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"


def best_edits(codes):
    """The least (cost, audit) of all ways to edit the turns, by trying them all."""
    found = []
    for edits in itertools.product("KRD", repeat=len(codes)):
        if any(c == "-" and e != "D" for c, e in zip(codes, edits)):
            continue
        cost = sum({"K": 0, "R": 3, "D": 4}[e] + (3 if c.isupper() and e != "D" else 0) for c, e in zip(codes, edits))
        kept = [(c.lower(), e) for c, e in zip(codes, edits) if e != "D"]
        for inserted in range(len(codes) + 2):
            for gaps in itertools.combinations_with_replacement(range(len(codes) + 1), inserted):
                audit = "".join("I" * gaps.count(i) + e for i, e in enumerate((*edits, "")))
                roles = iter(kept)
                choices = ["ua" if x == "I" else next(roles) for x in audit if x != "D"]
                choices = ["ua" if x == "ua" or x[1] == "R" else x[0] for x in choices]
                if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in itertools.product(*choices)):
                    found.append((cost + 3 * inserted, audit))
    return min(found)


def test_cells_hold_the_cheapest_edits():
    rng = random.Random(2)
    for codes in ["", "s", "-", "x", "ua", "au", "uua", "SsUa", *("".join(rng.choices("suaxSUAX-", k=rng.randint(1, 4))) for _ in range(60))]:
        cells = [dict(turn_cell(c)) for c in codes]
        assert cheapest(parse(cells)) == best_edits(codes), codes
        if cells:
            # Any division of a span gives the same cell.
            cut = rng.randint(1, len(cells))
            assert parse([parse(cells[:cut]), *([parse(cells[cut:])] if cells[cut:] else [])]) == parse(cells)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_of_small_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One?"), (2, 3, "user", "Two? \n"), (2, 4, "assistant", "Both."), (2, 4, "assistant", "Both."),
        (3, 0, "user", "cut o"), (3, 1, "assistant", "\t \n"),
        (4, None, "assistant", "First."), (4, None, None, None), (4, 5, "robot", "Last."),
        (None, 1, "user", "No id?"),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    named = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df, named).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello!", "assistant:Hi.")),
        2: (2, 0, 1, 0, 2, 7, "KIKKD", digest("user:One?", "assistant:", "user:Two? \n", "assistant:Both.")),
        3: (0, 1, 0, 1, 0, 8, "DD", digest("")),
        4: (0, 1, 0, 0, 2, 10, "DRR", digest("user:First.", "assistant:Last.")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:No id?", "assistant:")),
    }
    assert repair_conversations(df.limit(0)).count() == 0


def test_parts_of_long_conversations(spark, monkeypatch):
    """A conversation parsed in many parts gets the repair that it gets in one."""
    rng = random.Random(3)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"{i}{rng.choice('.!?x')}", None) for i in range(3000)] + [(8, 0, "user", "Short.", None)]
    df = spark.createDataFrame(rows, TURNS)
    whole = sorted(map(tuple, repair_conversations(df).collect()))
    monkeypatch.setattr(repair, "PART_TURNS", 7)
    assert sorted(map(tuple, repair_conversations(df).collect())) == whole
    assert len(whole[0][7].replace("I", "")) == 3000
