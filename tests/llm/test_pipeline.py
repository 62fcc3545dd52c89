from corpus_samples import odd_docs, prose

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    item = prose(40, 17)
    near = prose(300, 5).split()
    near[150] = "changed"
    # made-up documents: two near copies, one with a benchmark item, one without letters, a passage that two share
    texts = [prose(300, 5), " ".join(near), f"{prose(90, 2)} {item}", "12 34 !", None, "",
             f"{prose(80, 3)}\n{prose(60, 11)}", f"{prose(80, 4)}\n{prose(60, 11)}", *(prose(120, 20 + i) for i in range(12))]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [0, 6, 7, *range(8, 20)]
    placed = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip([(-1, 0, 0), *placed], placed))


def test_each_stage_takes_odd_and_empty_tables(spark, odd_docs, tmp_path):
    item = " ".join(f"item{i}" for i in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, odd_docs, str(tmp_path))
        assert {4, 6} <= {r.doc_id for r in kept.select("doc_id").collect()}, name
        if name != "packing":
            assert kept.columns == odd_docs.columns
        assert stage(spark, odd_docs.limit(0), str(tmp_path)).count() == 0
