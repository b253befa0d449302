"""The whole pipeline over small texts, made up for the test, with odd rows and clashing columns."""

import random

from quarry.llm.tables import stored

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdeimnorst") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    text = lambda toxic: " ".join(draw.choices(words, k=80) + ["zark vlim"] * (3 * toxic))
    texts = [text(i % 4 == 0) for i in range(400)]
    rows = [(i, t, "mine", "yours", 7) for i, t in enumerate(texts)]
    rows += [(1000, texts[1], None, None, None), (1001, texts[2] + " more", "a", "b", 1), (1002, None, "a", "b", 1), (1003, "", "a", "b", 1)]
    rows += [(1004, texts[3] + " Mail me@mail.example.com", "a", "b", 1), (None, texts[5] + " " + texts[6], "a", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity string, replaced string, digest int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, left, str(tmp_path)))
        assert left.columns == docs.columns
    kept = {r.doc_id: r for r in left.collect()}
    clean = {i for i in range(400) if i % 4}
    assert len(clean & kept.keys()) >= 0.97 * len(clean) and len(kept.keys() & {i for i in range(400) if not i % 4}) <= 5
    assert kept[1].toxicity == "mine" and kept[1].replaced == "yours" and kept[1].text == texts[1]
    assert 1000 not in kept and 1001 not in kept and None in kept
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept.keys()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
