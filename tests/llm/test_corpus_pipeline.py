"""The whole corpus pipeline on odd rows."""

from __future__ import annotations

import time
from functools import lru_cache

import corpus_pipeline
from changemart.llm.personal_data import without_personal_data
from changemart.llm.piece_encoding import encoder_of
from changemart.llm.queries import tokenizer_path
from changemart.llm.steps import released_when_idle


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Made-up documents: copies, missing and repeated ids, noise, private data, columns with the operators' own names."""
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(40 + i % 7)) + "."
    rows = [(i, text(i), "en", f"s{i % 3}", 9, 1, "x") for i in range(60)]
    rows += [(100 + i, text(i), "en", "s1", 9, 1, "x") for i in range(10)]
    rows += [(None, text(200), "en", None, None, 1, "x"), (None, text(201), "de", "s2", 9, None, None), (5, text(202), "en", "s0", 9, 1, "x")]
    rows += [(300, None, "en", "s0", 0, 1, "x"), (301, "", "en", "s0", 0, 1, "x"), (302, "#| " * 50, "en", "s0", 9, 1, "x")]
    rows += [(303, text(303) + " mail jo@mail.example.org", "en", "s0", 9, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, target string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found, columns = docs, docs.columns
    texts = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, found, str(tmp_path)).cache()
        texts[name] = [r.text for r in found.collect()] if "text" in found.columns else None
        assert name == "token_ids" or found.columns == columns
    kept = {*map(text, range(60)), *map(text, (200, 201, 202))}
    assert set(texts["quality_rules"]) == {*kept, rows[-1][1]}
    assert sorted(texts["near_dedup"]) == sorted({*kept, rows[-1][1]})
    assert not any("jo@mail" in t for t in texts["personal_data"]) and kept < set(texts["personal_data"])
    assert set(texts["source_mixture"]) <= set(texts["personal_data"]) and len(texts["source_mixture"]) > 60
    encoder = encoder_of(tokenizer_path("piece_bpe_32k.model"))
    assert sorted(r.ids for r in found.collect()) == sorted(encoder.encode(t).tolist() for t in texts["source_mixture"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == found.count()


def test_a_worker_forgets_what_no_task_uses():
    @lru_cache(1)
    def remembered():
        return object()

    with released_when_idle(remembered, seconds=0.2):
        first = remembered()
    with released_when_idle(remembered, seconds=0.2):
        assert remembered() is first
        time.sleep(0.4)
        assert remembered() is first
    time.sleep(0.6)
    assert remembered.cache_info().currsize == 0


def test_texts_pass_one_python_worker_to_lose_personal_data(odd_docs):
    plan = without_personal_data(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
