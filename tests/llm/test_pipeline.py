"""The whole corpus pipeline over documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_pass_all_stages(spark, tmp_path, monkeypatch):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]
    prose = lambda: "\n\n".join(" ".join(draw.sample(words, 20)) + "." for _ in range(6))
    passage = " ".join(draw.sample(words, 30)) + "."
    kept, copy, leak = prose(), prose(), f"{prose()}\n\n{passage}"
    rows = [(1, kept), (2, copy), (3, copy), (4, leak), (5, "Home | News | Login"), (None, None), (7, prose() + " Write to someone@example.com."), (1, prose())]
    spark.createDataFrame([(i, t, None, "web", None) for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = {}

    def watched(name, stage):
        def run(spark, docs, folder):
            seen[name] = docs.collect()
            return stage(spark, docs, folder)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*x) for x in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {name: sorted(r.text or "" for r in held) for name, held in seen.items()}
    assert texts["near duplicates"] == sorted(t for i, t in rows if i not in (5, None))
    assert texts["decontamination"] == sorted({t for i, t in rows if i not in (5, None)})
    assert texts["personal data"] == sorted({t for i, t in rows if i not in (4, 5, None)})
    assert texts["packing"] == sorted({t.replace("someone@example.com", "<EMAIL>") for i, t in rows if i not in (4, 5, None)})
    assert sorted(r.doc_id for r in packed) == [1, 1, 2, 7]
