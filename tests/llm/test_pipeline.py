import os
import random

import numpy as np

import corpus_pipeline
from indicata.llm.tokens import encoder, vocabulary_path


def text(seed, words):
    r = random.Random(seed)
    return " ".join(r.choice(["the", "of", "house", "river", "was", "and", "there", "stone", "green"]) + str(r.randrange(900)) for _ in range(words))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, documents, tmp_path):
    leaked = text(99, 40)
    rows = [(i, text(i, 200)) for i in range(10, 40)]
    rows += [(50, rows[3][1]), (51, rows[3][1].replace("\n", " ") + "  "), (52, f"{text(52, 100)} {leaked}"), (53, None), (54, "--- 12"),
             (55, f"{text(55, 100)} write to someone@mail.example")]  # made up
    table = documents(rows).selectExpr("*", "doc_id * 2 AS score").withColumnRenamed("source", "component_id")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table.unionByName(table.where("doc_id = 12"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == 31 and set(kept) == {*range(10, 40), 55}
    assert all(kept[i] == t for i, t in rows[:30]) and kept[55].endswith("write to [email]")
    pieces = corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()
    encode = encoder(vocabulary_path()).encode
    for i, own in kept.items():
        ids = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i)
        assert np.frombuffer(ids, "<u4")[:-1].tolist() == encode([own])[0].tolist()


def test_different_texts_under_one_id_both_stay(documents):
    rows = [(1, text(1, 200)), (5, text(1, 200)), (5, text(2, 200)), (5, text(2, 200)), (7, text(3, 200)), (None, text(3, 200))]
    table = documents(rows).selectExpr("*", "doc_id AS fingerprint")
    kept = corpus_pipeline.drop_near_duplicates(table.sparkSession, table, "")
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, text(1, 200)), (5, text(2, 200)), (7, text(3, 200)), (0, text(3, 200))])


def test_only_leaking_texts_are_dropped(spark, documents, tmp_path):
    leaked = text(99, 40)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = documents([(1, text(1, 60)), (1, leaked), (None, leaked), (None, text(2, 60)), (2, None)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path))
    assert kept.columns == table.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, text(1, 60)), (None, text(2, 60)), (2, None)}


def test_every_stage_takes_an_empty_table(spark, documents, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), str(tmp_path)).count() == 0


def test_the_whole_run_on_odd_tables(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert 0 < packed.select("doc_id").distinct().count() <= documents.count()
