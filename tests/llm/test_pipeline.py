"""The corpus pipeline over the smallest data folder, and its choice among near-duplicates."""

import corpus_pipeline
from cardstream.sources.tables import read_table


def test_stages_keep_columns_and_work_on_what_is_left(spark, small):
    docs = read_table(spark, small, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == before


def test_one_row_of_each_near_duplicate_group_stays(spark, small):
    words = lambda start: " ".join(f"word{i}" for i in range(start, start + 80))
    texts = [(None, words(0)), (None, words(100)), (None, words(100)), (5, words(200)), (5, words(200)),
             (None, words(300)), (8, words(300)), (7, words(300)), (9, words(400)), (9, words(500))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small)
    want = [(None, words(0)), (None, words(100)), (5, words(200)), (7, words(300)), (9, words(400)), (9, words(500))]
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))
