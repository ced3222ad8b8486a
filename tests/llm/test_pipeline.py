"""The whole corpus pipeline on a small table with odd rows, stopped and started again. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    return " ".join(rng.choices(words, k=n)) + "."


def test_pipeline_keeps_clean_documents_and_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    passage = prose(1000, 70)
    texts = {i: prose(i, 150) for i in range(40)}
    texts |= {50: texts[3], 51: texts[3].replace(".", " end."), 52: texts[4] + " " + passage, 53: passage + " " + texts[5][::-1],
              54: None, 55: "", 56: "$$ ## " * 90, 57: prose(57, 9_000)}
    junk = {100 + i: " ".join(random.Random(i).choices(["$$$", "###", "click", "0000", "||"], k=120)) for i in range(40)}
    question = " ".join(texts[7].split()[20:45])
    tables = tmp_path / "tables"
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in (texts | junk).items()], DOCUMENTS).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(i, 0, 0) for i in junk], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([("q", question), ("n", None)], "item_id string, text string").write.parquet(f"{tables}/benchmark.parquet")

    def stopped(*_):
        raise RuntimeError("stopped")

    stages = list(corpus_pipeline.STAGES)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("stop", stopped)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tables), str(tmp_path / "steps"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*[(name, stopped) for name, _ in stages[:3]], *stages[3:]])
    packed = corpus_pipeline.run(spark, str(tables), str(tmp_path / "steps")).collect()

    kept = {row.doc_id for row in packed}
    assert set(range(40)) - {7} <= kept, "clean documents stay"
    assert not kept & {7, 50, 51, 54, 55, *junk}, "contaminated, copied, empty and bad documents go"
    long = sorted((row.start, row.length) for row in packed if row.doc_id == 57)
    assert len(long) > 1 and all(a + n == b for (a, n), (b, _) in zip(long, long[1:])), "a long text is cut without gaps"
    assert all(row.offset + row.length <= 4096 for row in packed)


def test_pipeline_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
