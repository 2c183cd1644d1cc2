"""The pipeline's stages leave the columns that a user's documents bring along as they are."""

import corpus_pipeline


def test_columns_named_like_measures_survive(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame(
        [(1, text, 80, "mine", 7, 1), (1, text, 80, "mine", 7, 1), (2, None, 0, "x", None, 2), (3, "", 0, "x", 0, 3),
         (4, text.replace("w", "v"), 80, None, None, None)],
        "doc_id long, text string, n_chars long, kept string, n_words int, `my col` int")
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("n_chars > 0").collect()))
    for _, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    assert {(r["doc_id"], r["kept"], r["n_words"], r["my col"]) for r in kept.collect()} == {
        (1, "mine", 7, 1), (4, None, None, None)}
