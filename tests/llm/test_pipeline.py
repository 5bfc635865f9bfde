"""The corpus pipeline over a small made-up folder of documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(corpus_session, tmp_path):
    rng = random.Random(9)
    sentence = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    texts = {i: sentence(60) for i in range(40)}
    item = sentence(30)
    texts[50], texts[51] = texts[3], texts[4] + " more"
    texts[52] = f"{sentence(20)} {item} {sentence(20)}"
    texts[53] = f"{sentence(40)} jane.doe@example.com"  # made up for the test
    texts[54], texts[55] = None, "1234 !!"
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in texts.items()] + [(None, sentence(30), "aa", None, None)]
    folder = str(tmp_path)
    corpus_session.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    corpus_session.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet")
    )

    docs = corpus_session.read.parquet(os.path.join(folder, "documents.parquet"))
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r.text for r in docs.collect()}
        docs = corpus_pipeline.keep(stage(corpus_session, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after = {r.doc_id: r.text for r in docs.collect()}
        gone.append(set(before) - set(after))
    assert gone == [{54, 55}, {50, 51}, {52}, set()]
    assert "jane.doe" in before[53] and "jane.doe" not in after[53]
    assert {i for i in before if before[i] != after[i]} == {53}

    result = corpus_pipeline.run(corpus_session, folder).collect()
    assert {r.doc_id for r in result} == set(after)
    assert all(r.round_trip and r.n_tokens == len(r.ids) > 0 for r in result)


def test_other_columns_stay_and_an_empty_table_passes(corpus_session, tmp_path):
    schema = f"{COLUMNS}, score double, lang_pred string, n_entities long, component_id long, items string"
    rng = random.Random(10)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    row = (1, f"{text} jane.doe@example.com", "aa", "s", 1, 0.123, "mine", 77, 88, "kept")  # made up for the test
    folder = str(tmp_path)
    corpus_session.createDataFrame([(1, "a benchmark item of no importance")], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet")
    )
    for rows in ([row], []):
        docs = corpus_session.createDataFrame(rows, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.keep(stage(corpus_session, docs, folder), name)
            assert [tuple(r)[5:] for r in docs.collect()] == [r[5:] for r in rows]
        assert corpus_pipeline.token_ids(corpus_session, docs, folder).count() == len(rows)
