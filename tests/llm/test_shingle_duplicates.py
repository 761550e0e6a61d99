"""Near-duplicates by shingles and their signatures against brute force on made-up texts."""

import random

import numpy as np
import pytest

from candlefold.llm import shingle_duplicates
from candlefold.llm.shingle_duplicates import shingle_duplicate_groups
from candlefold.llm.superminhash import signatures
from candlefold.llm.tables import join_groups


def shingles(text):
    words = (text or "").lower().split()
    return set(zip(words, words[1:], words[2:])) if len(words) > 3 else {tuple(words)} - {()}


def groups_by_brute_force(rows, percent=85):
    sets, root = {key: shingles(text) for key, text in rows}, {key: key for key, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {key: low if r == high else r for key, r in root.items()}
    return {key: (len(sets[key]), root[key]) for key in sets}


def one_by_one(elements, slots):
    """Signature by the definition: every element goes through all slots."""
    lowest = np.full(slots, np.iinfo(np.uint32).max, dtype=np.uint32)
    for element in elements:
        lowest = np.minimum(lowest, signatures(np.array([element], dtype=np.uint64), np.array([1]), slots)[0])
    return lowest


def test_early_stopping_changes_no_signature():
    draw = np.random.default_rng(1)
    sets = [draw.integers(0, 1 << 63, size, dtype=np.uint64) for size in (1, 2, 7, 40, 300, 0)]
    found = signatures(np.concatenate(sets), np.array(list(map(len, sets))), 80)
    for own, elements in zip(found, sets):
        assert (own == one_by_one(elements, 80)).all()


def test_equal_slots_estimate_similarity():
    draw, errors = np.random.default_rng(2), []
    for _ in range(200):
        pool = draw.integers(0, 1 << 63, 60, dtype=np.uint64)
        a, b = signatures(np.concatenate([pool[:50], pool[10:]]), np.array([50, 50]), 80)
        errors.append((a == b).mean() - 40 / 60)
    assert abs(np.mean(errors)) < 0.015
    assert np.std(errors) < (40 / 60 * 20 / 60 / 80) ** 0.5  # less than with independent hashes


@pytest.mark.parametrize("task_shingles", [1 << 22, 300])
def test_groups_against_brute_force(spark, monkeypatch, task_shingles):
    monkeypatch.setattr(shingle_duplicates, "_TASK_SHINGLES", task_shingles)
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    rows = [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "TWO  words"), (905, "two"), (906, "x " * 40_000)]
    for group in range(4):
        text = [word() for _ in range(120)]
        for i in range(14):
            edited = list(text)
            for _ in range(draw.randrange(9)):
                edited[draw.randrange(120)] = word()
            rows.append((group * 100 + i, " ".join(edited)))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set_id string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_duplicate_groups(docs).collect()}
    assert found == groups_by_brute_force(rows)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(4, "one two three four"), (4, "one two three four"), (None, "ONE two three four"), (None, "no key at all here"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, shingle_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(4, 2, 4), (4, 2, 4), (None, 2, 4), (None, 3, None), (2, 0, 2)], key=str)
    assert shingle_duplicate_groups(docs.limit(0)).count() == 0


def test_join_of_crowded_groups(spark):
    rows = spark.createDataFrame([(i, 0 if i % 3 else i) for i in range(60)], "id long, g long")
    groups = rows.groupBy("g").count().selectExpr("g", "count AS n", "g * 2 AS twice")
    found = {r.id: r.twice for r in join_groups(rows, groups, "g", "n", most=10).collect()}
    assert found == {i: 0 if i % 3 else 2 * i for i in range(60)}
