"""The whole corpus pipeline on small tables with odd rows and a column whose name it uses itself."""

import random

import corpus_pipeline


def _tables(spark, folder, docs):
    spark.createDataFrame(docs, "doc_id long, text string, source string, quality string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(1)
    clean = [(i, " ".join(f"word{rng.randrange(10**6)}" for _ in range(60)), "ab"[i % 2], "high") for i in range(40)]
    odd = [(50, None, "a", None), (51, "", None, None), (52, "too short", "a", "low"), (60, clean[0][1], "a", "high"), clean[3], (None, clean[5][1], None, None)]
    _tables(spark, tmp_path, clean + odd)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} <= set(range(40))
    assert len({piece.doc_id for piece in pieces}) >= 25  # a source above its share is taken in part
    filled = {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length


def test_pipeline_without_documents(spark, tmp_path):
    _tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
