"""Conversation repair against a search over all edits; the turns are made up."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from candlefold.llm.conversation_repair import Parser, conversation_digests, conversation_reports, repaired_turns

WELL_FORMED = re.compile("(s?(ua)+)?")


def cheapest_by_search(turns):
    """Try every edit of every turn with up to two inserts in each gap."""
    best = (10**9, "")
    gaps = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    choices = []
    for role, must_go, truncated in turns:
        own = [("D", "", 2)]
        if not must_go:
            own += [("K", role, 5 * truncated), ("R", "u", 1 + 5 * truncated), ("R", "a", 1 + 5 * truncated)]
        choices.append(own)
    for edits in product(*choices):
        for inserts in product(gaps, repeat=len(turns) + 1):
            roles, audit, cost = "", "", 0
            for i, inserted in enumerate(inserts):
                roles, audit, cost = roles + "".join(inserted), audit + "I" * len(inserted), cost + 5 * len(inserted)
                if i < len(turns):
                    roles, audit, cost = roles + edits[i][1], audit + edits[i][0], cost + edits[i][2]
            if (cost, audit) < best and WELL_FORMED.fullmatch(roles):
                best = (cost, audit)
    return best


@pytest.mark.parametrize("seed", range(25))
def test_parser_finds_the_cheapest_edits(seed):
    draw = random.Random(seed)
    turns = [(draw.choice("suuaax"), draw.random() < 0.15, False) for _ in range(draw.randrange(4))]
    turns = [(role, gone, not gone and draw.random() < 0.3) for role, gone, _ in turns]
    parser = Parser()
    for turn in turns:
        parser.read(*turn)
    assert parser.best() == cheapest_by_search(turns)


def test_long_conversations_keep_every_letter():
    parser = Parser()
    for i in range(3001):
        parser.read("ua"[i % 2], False, False)
    assert parser.best() == (2, "K" * 3000 + "D")


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (1, 7, "assistant", "Hello! \n"),
        (2, 1, "user", " \t"), (2, 2, None, None), (3, 1, "user", "One?"), (3, 2, "user", "Two."), (3, 3, "assistant", "cut off"),
        (None, 5, "assistant", "Alone."), (None, 6, "user", "Why?"),
    ]
    # "tie" and "place" are names that the operator uses itself
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, tie string, place int")
    reports = conversation_reports(turns)
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found[1] == (2, 0, 1, 0, 1, 2, "KKDK")
    assert found[2] == (0, 2, 0, 0, 1, 4, "DD")
    assert found[3] == (0, 0, 0, 1, 1, 3, "KRD")
    assert found[None] == (0, 0, 0, 0, 0, 2, "RR")
    repaired = repaired_turns(turns, reports)
    by_place = {}
    for r in repaired.collect():
        by_place.setdefault(r.conv_id, []).append((r.place, r.edit, r.role, r.text))
    assert by_place[1] == [(0, "K", "system", "Be kind."), (1, "K", "user", "Hi."), (2, "K", "assistant", "Hello! \n")]
    assert by_place[3] == [(0, "K", "user", "One?"), (1, "R", "assistant", "Two.")]
    assert 2 not in by_place
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    assert digests[None] == hashlib.sha256(b"user:Alone.\nassistant:Why?").hexdigest()
    empty = conversation_reports(turns.limit(0))
    assert empty.count() == 0 and repaired_turns(turns.limit(0), empty).count() == 0


def test_inserted_turns_are_empty(spark):
    turns = spark.createDataFrame([(9, 0, "user", "One?")], "conv_id long, turn long, role string, text string")
    reports = conversation_reports(turns)
    assert reports.first().audit == "D"  # cheaper than an inserted answer
    repaired = repaired_turns(turns, reports.withColumn("audit", F.lit("KI")))
    assert [tuple(r)[2:] for r in repaired.collect()] == [("K", "user", "One?"), ("I", "assistant", "")]
