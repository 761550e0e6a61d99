"""The filter audit against a plain recount of small made-up texts."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from candlefold.llm import filter_audit
from candlefold.llm.filter_audit import audit_filters, failed_filters, filter_masks, repeat_sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text):
    words = WORD.findall(text)
    return [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)),
    ]


LONG = " ".join(f"word{i}" for i in range(200))
ROWS = [
    (1, LONG, "en", 1), (2, LONG, "en", 2), (3, None, None, 3), (4, "", "", 4), (5, "ÄÖ ÜÉ x", "de", 5),
    (6, "A b\x0bc\x1dd # " * 120, "de", 6), (7, " ".join([LONG] * 60), "de", 7), (8, LONG, "de", 8), (9, "ABC", "de", 9),
]


@pytest.fixture(scope="module")
def docs(spark):
    # "hash" and "part" are names that the operator uses itself
    return spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, lang string, hash long, part string")


def test_rules_of_single_texts():
    for _, text, *_ in ROWS:
        mask = failed_filters((text or "").encode())
        assert [bool(mask >> i & 1) for i in range(4)] == failures(text or "")


def test_every_order_against_a_recount(spark, docs):
    labels = [(1, 1, 0), (2, 1, 1), (2, 1, 1), (6, 0, 1), (4, None, 1), (99, 1, 1)]
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    seen, masks = set(), []
    for key, text, lang, _ in ROWS:
        text = text or ""
        failed = {name for name, fails in zip("ABCD", failures(text)) if fails} | ({"E"} if text in seen else set())
        seen.add(text)
        own = [row for row in labels if row[0] == key]
        masks.append((lang or "", failed, any(r[1] == 1 for r in own), any(r[2] == 1 for r in own)))
    assert len(found) == 3 * 120 * 5
    removed_in_all = Counter()
    for row in found:
        removed_in_all[row.part, row.filter_order[row.step - 1]] += row.removed
    orders = {"".join(p) for p in permutations("ABCDE")}
    for row in found:
        assert row.filter_order in orders
        name, before = row.filter_order[row.step - 1], set(row.filter_order[: row.step - 1])
        own = [m for m in masks if m[0] == row.part]
        gone = [m for m in own if name in m[1] and not m[1] & before]
        assert row.kept == sum(not m[1] & (before | {name}) for m in own)
        assert row.removed == len(gone) and row.good_lost == sum(m[2] for m in gone) and row.toxic_lost == sum(m[3] for m in gone)
        assert row.redundant == sum(name in m[1] and bool(m[1] & before) for m in own)
        assert row.unique_fails == sum(m[1] == {name} for m in own)
        assert row.shapley == removed_in_all[row.part, name]


def test_repeated_rows_and_null_keys(spark):
    rows = [(5, "same", "a"), (5, "same", "a"), (7, "same", "a"), (None, "same", "a"), (None, "other", "a"), (5, "other too", "a")]
    marked = filter_masks(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(((r.key is None, r.key), r.mask >= 16) for r in marked if r.mask >= 16) == [((False, 7), True), ((True, None), True)]
    assert filter_masks(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_sketch_clears_unique_texts_and_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "_SEGMENT", 1 << 10)
    values = [(i * 7919 - 4000,) for i in range(3000)]
    repeats = values[::10]
    bits, size = repeat_sketch(spark.createDataFrame(values + repeats, "hash long").repartition(5))
    places = filter_audit._counters(np.array([v for v, in values]), size)
    maybe = (np.unpackbits(bits)[places] == 1).all(axis=1)
    assert size == 1 << 15 and maybe[::10].all()
    assert maybe.sum() < len(repeats) + 0.05 * len(values)
