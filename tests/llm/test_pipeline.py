"""The whole corpus pipeline over a small table, stage by stage. All texts are invented for the test."""

import os
import random

import pytest

import corpus_pipeline
from tests.conftest import rows

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=150):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)) + "."


def test_clean_texts_come_out_once_and_as_tokens(spark, scratch, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    clean = {i: prose(i) for i in range(40)}
    texts = dict(clean)
    texts[0] = f"Home | About | Contact | Help\n{clean[0]}\nAll rights reserved."  # cleaned, then a copy of 50
    texts[50] = clean[0]
    texts[51] = clean[1] + " one more end"  # a near copy of 1
    texts[52] = " | ".join(prose(52).split())  # a menu from end to end
    texts[53], texts[54], texts[55] = None, "", "too short"
    clean[2] = texts[2] = f"## Installation\n{clean[2]}\nBake the cookies for ten minutes and let them cool."
    table = [(i, t, "en", "src1", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(table, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")

    seen = {}

    def watched(name, stage):
        def run(spark, docs, tables_dir):
            seen[name] = dict(rows(docs.select("doc_id", "text")))
            return stage(spark, docs, tables_dir)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    got = corpus_pipeline.run(spark, scratch)

    assert seen["quality_rules"] == texts
    assert seen["exact_dedup"] == clean | {50: clean[0], 51: texts[51]}
    assert sorted(seen["near_dedup"]) == [*range(1, 40), 50, 51]
    assert sorted(seen["source_mix"]) == [*range(1, 40), 50]
    assert seen["token_ids"] == {i: t for i, t in (clean | {50: clean[0]}).items() if i}
    library = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    library.no_truncation()
    for doc_id, ids in rows(got.select("doc_id", "token_ids")):
        assert list(ids) == library.encode(seen["token_ids"][doc_id], add_special_tokens=False).ids
