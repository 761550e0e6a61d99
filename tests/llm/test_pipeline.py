"""The corpus pipeline from end to end on a small table of made-up texts."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_from_documents_to_pieces(spark, tmp_path):
    words = {
        "en": "the and of to in that with for was this which from have not are", "de": "der die und das nicht mit ist ein auch auf für sich dem von",
        "fr": "le la les des est dans que pour une pas sur avec plus cette", "es": "el los las que por una con para del como más pero sus este",
    }
    draw = random.Random(8)
    sentence = lambda lang: " ".join(draw.choices(words[lang].split(), k=9)).capitalize() + f" {draw.randrange(10**6)}."
    rows = [(i, " ".join(sentence(lang) for _ in range(12)), lang) for i, lang in enumerate(list(words) * 30)]
    passage = " ".join(sentence("en") for _ in range(6))
    rows[0] = (0, f"{rows[0][1]} {passage}", "en")
    rows += [(500, " ".join([passage, *(sentence("en") for _ in range(12))]), "en")]
    rows += [(600, rows[8][1], "en"), (601, "too short", "en"), (602, None, None), (603, "%& " * 90, "de")]
    docs = spark.createDataFrame([(*r, "site", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))

    kept = spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    texts = {r.doc_id: r for r in kept.collect()}
    assert set(texts) == {*range(120), 500}
    assert passage in texts[0].text and passage not in texts[500].text and texts[500].n_chars == len(texts[500].text)

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(texts)
    total = {p.doc_id: p.doc_tokens for p in pieces}
    assert sum(p.length for p in pieces) == sum(total.values())
