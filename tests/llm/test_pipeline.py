"""The whole corpus pipeline over a small made-up documents table."""

import random

import corpus_pipeline
from cohortwise.llm.stored import possibly_in, stored

from .test_documents import sentence


def test_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    rng = random.Random(9)
    rows = [(k, "\n".join(sentence(rng, 25) for _ in range(4)), "en", "s", 0) for k in range(400)]
    rows += [(k + 1000, rows[k][1], "en", "s", 0) for k in range(20)]
    rows += [(2000, None, None, None, None), (None, "no id " + sentence(rng, 30), None, None, None), (2001, "", "en", "s", 0), rows[5]]
    insults = {k for k in range(200, 400) if k % 4 == 0}  # made up
    rows = [(i, t + " you zork" if i in insults else t, *rest) for i, t, *rest in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k in insults)) for k in range(200, 380)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stored(stage(spark, docs, str(tmp_path)), "test")
        assert new.columns == docs.columns, name
        docs = new
    left = [r.doc_id for r in docs.collect()]
    assert sorted(i for i in left if i is not None) == sorted({*range(400), 2000, 2001} - insults) and left.count(None) == 1
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(left)


def test_copies_with_blank_lines_go_whole(spark, tmp_path):
    """Made-up texts with headings and blank lines between paragraphs."""
    rng = random.Random(3)
    text = "\n\n".join(["A heading", sentence(rng, 20), "Short paragraph", sentence(rng, 20)])
    rows = [(1, text, 0), (2, text, 0), (3, f"own start\n\n{text}\n\nown end", 0), (4, f"\n{text}\n\n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).collect()}
    assert left == {1: text, 3: "own start\n\n\nown end"}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()


def test_few_ids_are_found_with_a_small_bitmap(spark):
    df = spark.range(20_000)
    ids = df.where("id % 1000 = 7")
    asked = possibly_in(df, ids, n_ids=20)
    assert asked.where("id % 1000 = 7 and not possible").isEmpty()
    assert asked.where("possible").count() < 200
