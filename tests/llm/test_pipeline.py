"""Stages of the corpus pipeline on rows with nulls and repeated ids; all texts are made up for the tests."""

import corpus_pipeline


def test_an_unlabelled_corpus_keeps_its_texts(spark):
    rows = [(1, "the house", None), (2, None, None), (3, "12 34 !", None), (4, "", None), (5, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 5}


def test_each_group_of_near_duplicates_keeps_one_row(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(40)) for w in ("oak", "elm", "fir", "ash"))
    rows = [(None, one), (None, two), (7, two), (5, three), (5, four), (5, four), (6, four), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, one), (7, two), (5, three), (5, four)], key=str)


def test_all_stages_keep_the_columns_and_mask_secrets(spark, tmp_path):
    """Clashing column names, one secret that is made up for the test, and a run over all stages."""
    words = lambda n, seed: " ".join(f"{chr(97 + (i * seed) % 26)}{chr(97 + (i + seed) % 26)}" for i in range(n))
    rows = [(i, words(30 + i, i + 1) + (" password=hunter2hunter2" if i == 3 else ""), "en", f"s{i % 2}", "kept", 7)
            for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, language string, shard int")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.without_secrets, corpus_pipeline.mixed_sources):
        kept = stage(spark, docs, "")
        assert kept.schema.names == docs.schema.names
        assert {(r.language, r.shard) for r in kept.collect()} == {("kept", 7)}
    assert not any("hunter2" in r.text for r in corpus_pipeline.without_secrets(spark, docs, "").collect())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} <= set(range(12)) and sum(p.length for p in pieces) > 0
