"""Quality, language, toxicity and preference operators on small made-up rows."""

import random

import numpy as np

from candlefold.llm import host_rules, language_id, toxicity
from candlefold.llm.preferences import format_preferences


def test_text_counts_by_hand():
    text = "One two two\nOne two two\n\nÉté # |"
    counts = dict(zip(host_rules._COUNTS, host_rules.text_counts(text.encode())))
    assert counts["n_words"] == 9 and counts["word_chars"] == 23 and counts["n_symbols"] == 2
    assert counts["n_dup_lines"] == 1 and counts["n_repeat_words"] == 6
    assert set(host_rules.text_counts(b"")) == {0}


def test_verdicts_of_hosts_count_for_their_documents(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"w{i}%%" for i in range(60))
    rows = [(i, clean, "good") for i in range(60)] + [(100, junk, "good"), (101, junk.upper(), "good")]
    rows += [(200 + i, junk, "bad") for i in range(30)] + [(300, clean, "bad"), (301, clean, None), (302, None, "good"), (5, clean, "good")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, host int")  # a name used inside
    kept = host_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(60), 5, 100, 301])
    assert host_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    words = {  # common words, put in random order to make up texts
        "en": "the and of to in that with for was this which from have not are", "de": "der die und das nicht mit ist ein auch auf für sich dem von",
        "fr": "le la les des est dans que pour une pas sur avec plus cette", "es": "el los las que por una con para del como más pero sus este",
    }
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=40)), lang) for i in range(40) for lang in words]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for lang, some in words.items():
        name, score = model.predict(" ".join(draw.choices(some.split(), k=30)))
        assert name == lang and 0.5 < score <= 1
    assert model.predict(None) == model.predict("12 + 30!") == ("und", 0.0)
    none = language_id.fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert none.predict("words") == ("und", 0.0)


def test_texts_in_unlearned_languages_go(spark):
    words = {  # common words, put in random order to make up texts
        "en": "the and of to in that with for was this which from have not are", "de": "der die und das nicht mit ist ein auch auf für sich dem von",
        "fr": "le la les des est dans que pour une pas sur avec plus cette", "es": "el los las que por una con para del como más pero sus este",
    }
    draw = random.Random(5)
    rows = [(i * 4 + j, " ".join(draw.choices(words[lang].split(), k=30)), lang) for i in range(40) for j, lang in enumerate(words)]
    others = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "xqzv kjwq pvvx zzkq wxjh qqpk vbxz", "12 + 30!", None,  # made-up text in no language
    ]
    docs = spark.createDataFrame(rows + [(1000 + i, text, None) for i, text in enumerate(others)], "doc_id long, text string, lang string")
    kept = language_id.keep_known_languages(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


def test_disguised_words_are_restored():
    counts = np.zeros(toxicity.LetterModel.SIZE**3)
    for word in ["idiot", "clown", "the", "worthless"] * 50:
        codes = [0, 0, *map(toxicity.LetterModel.code, word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[(a * toxicity.LetterModel.SIZE + b) * toxicity.LetterModel.SIZE + c] += 1
    letters = toxicity.LetterModel(counts)
    # Insults in made-up disguises.
    for disguised in ["1d10t", "i-d-i-o-t", "!diot", "idiooooot", "i.d.1.0.t"]:
        assert letters.restore(disguised) == "idiot"
    assert toxicity.restored_words("The c l o w n, the### cl0wn!", letters, {}) >= {"the", "clown"}


def test_preferences_share_their_common_turns(spark):
    turn = "array<struct<role: string, text: string>>"
    start = [("user", "Hi"), ("assistant", "Hello")]
    rows = [
        (1, [*start, ("user", "A?"), ("assistant", "Yes")], [*start, ("user", "A?"), ("assistant", "No")]),
        (2, start, start), (3, None, [(None, None)]), (4, [("user", "x")], [("user", "y")]),
    ]
    pairs = spark.createDataFrame(rows, f"shared long, chosen {turn}, rejected {turn}")  # a name used inside
    found = {r.shared: r for r in format_preferences(pairs).collect()}
    assert found[1].n_prompt_turns == 3 and found[1].prompt.endswith("<|user|>\nA?<|end|>\n")
    assert [(s.text, s.learned) for s in found[1].chosen_completion] == [("<|assistant|>\n", False), ("Yes<|end|>\n", True)]
    assert found[1].rejected_completion[1].text == "No<|end|>\n"
    assert found[2].n_prompt_turns == 2 and found[2].chosen_completion == found[2].rejected_completion == []
    assert found[3].prompt == "" and [s.learned for s in found[3].rejected_completion] == [False, False]
    assert found[4].n_prompt_turns == 0
