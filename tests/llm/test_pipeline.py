import corpus_pipeline


def test_stages_keep_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns, name
        docs = spark.createDataFrame(found.collect(), docs.schema)
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids <= left and len(ids) > len(left) / 2, name
        left = ids
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert encoded.keys() == left
    assert {r.doc_id: r.text for r in docs.collect()} == {i: r.decoded for i, r in encoded.items()}
