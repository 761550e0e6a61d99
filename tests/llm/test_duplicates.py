"""Near-duplicate, passage and fingerprint operators against brute force on small made-up texts."""

import random

import pytest

from candlefold.llm import simhash
from candlefold.llm.components import connected_components
from candlefold.llm.fingerprints import compare_with_edits, differing_paragraphs, with_tree
from candlefold.llm.sentence_spans import remove_repeated_passages, split_sentences


def groups_by_brute_force(values, distance):
    groups = []
    for value in values:
        near = [g for g in groups if any((value ^ other).bit_count() <= distance for other in g)]
        groups = [g for g in groups if g not in near] + [{value}.union(*near)]
    return sorted(map(sorted, groups))


@pytest.mark.parametrize("rows_per_task", [1 << 17, 7])
def test_links_join_all_close_fingerprints(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(simhash, "_BAND_ROWS", rows_per_task)
    draw = random.Random(1)
    values = {draw.getrandbits(63) for _ in range(60)} | {0, 7, (1 << 63) - 1}
    for value in list(values):
        values |= {value ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(5)}
    table = spark.createDataFrame([(v,) for v in values], "f long")
    found = {v: {v} for v in values}
    for node, root in connected_components(simhash.link_fingerprints(table, 3)).collect():
        found[root].add(node)
        found[node] = found[root]
    assert sorted({tuple(sorted(g)) for g in found.values()}) == list(map(tuple, groups_by_brute_force(values, 3)))


def test_classes_of_equal_null_and_empty_texts(spark):
    rows = [(5, "one two three four"), (3, "ONE two three  four"), (9, None), (8, ""), (None, " \n"), (1, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_classes(docs).collect()}
    assert found[5] == found[3] and found[5][1] == 3
    assert found[9] == found[8] == found[None] == (0, 8)
    assert found[1][1] == 1
    assert simhash.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_document_of_each_class_stays(spark):
    rows = [
        (3, "one two three four", "a"), (5, "ONE two three four", "b"), (5, "other words stand here", "c"),
        (None, "one two three four", "d"), (None, "only this row has these words", "e"), (7, None, "f"), (8, "", "g"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keeper string")  # a name that the operator uses itself
    kept = simhash.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns and sorted(r.keeper for r in kept.collect()) == ["a", "c", "e", "f"]
    assert simhash.keep_one_of_each_class(docs.limit(0)).count() == 0


def test_one_row_stays_of_a_document_delivered_twice(spark):
    rows = [(1, "one two three four"), (2, "other words stand here"), (2, None), (None, "these words have no key")]
    docs = spark.createDataFrame(rows * 3 + [(4, "ONE two three four")], "doc_id long, text string")
    kept = simhash.keep_one_of_each_class(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)


def test_later_copies_of_a_passage_go(spark):
    passage = "Here is a passage of some words. It goes on for two more sentences. They hold enough words to count."
    rows = [
        (1, f"The first text begins. {passage} Its end.", "x"), (2, f"Another one starts here. {passage}", "y"),
        (3, "Short. Text.", None), (4, None, None), (5, "", None), (3, "Short. Text.", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marks string")  # a name that the operator uses itself
    kept = sorted(map(tuple, remove_repeated_passages(docs, words=12).collect()), key=lambda r: (r[0], r[1] or ""))
    assert [r[1] for r in kept] == [rows[0][1], "Another one starts here. ", "Short. Text.", "Short. Text.", None, ""]
    assert [r[2] for r in kept][:2] == ["x", "y"]
    text = "word " * 90 + "end. And more!\n\n  tail"
    assert "".join(split_sentences(text)) == text


def test_passages_of_long_sentences_go_wherever_they_begin(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    passage = " ".join(word() for _ in range(76))
    rows = [(i, " ".join([*(word() for _ in range(before)), passage])) for i, before in enumerate([0, 16, 7, 31])]
    kept = dict(map(tuple, remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), words=12).collect()))
    assert kept[0] == passage
    for i, before in enumerate([16, 7, 31], 1):
        assert kept[i].split()[:before] == rows[i][1].split()[:before]
        assert len(kept[i].split()) - before < 2 * 12


def test_short_chance_repeats_stay(spark):
    short = "Thank you for reading this page to its end. Please come back soon. "  # 13 words
    long = short + "We wrote it for people who like long walks in the hills. They need good shoes and a map of the paths. "
    rows = [(1, short + "One text."), (2, short + "Another text."), (3, f"Third. {long}"), (4, f"Fourth text begins. {long}")]
    kept = dict(map(tuple, remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert kept == {**dict(rows), 4: "Fourth text begins. "}


def test_one_more_word_changes_one_phrase(spark):
    draw = random.Random(6)
    line = " ".join("".join(draw.choices("abdegimnorst", k=6)) for _ in range(800))
    docs = spark.createDataFrame([(1, line), (2, "word " + line)], "doc_id long, text string")
    assert {r.doc_id: r.near_next for r in compare_with_edits(docs).collect()}[1] > 0.98


def test_passages_without_spaces_go(spark):
    passage = "今天的天气非常好。我们一起去公园散步。"
    rows = [(1, f"他早上打来电话。{passage}"), (2, f"这是另一篇文章。{passage}大家都很高兴。"), (3, "好的。谢谢。"), (4, "好的。谢谢。")]
    kept = dict(map(tuple, remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), words=12).collect()))
    assert kept == {**dict(rows), 2: "这是另一篇文章。大家都很高兴。"}


def test_fingerprints_tell_and_locate_edits(spark):
    lines = [f"line {i} " + " ".join(str(i * k) for k in range(12)) for i in range(40)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines)), (3, None), (7, ""), (8, "  leading space"), (9, "leading space")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1.0
    assert found[3].fingerprint == found[7].fingerprint != found[8].fingerprint != found[9].fingerprint
    assert 0.4 < found[2].near_edited < 0.7 and found[2].near_next == 0.0
    edited = "\n".join([*lines[:11], "something else", *lines[12:]])
    trees = with_tree(with_tree(spark.createDataFrame([(rows[0][1], edited)], "a string, b string"), "a", "x"), "b", "y")
    assert trees.select(differing_paragraphs(trees.x, trees.y)).first()[0] == [12]
    assert compare_with_edits(docs.limit(0)).count() == 0
