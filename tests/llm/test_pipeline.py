"""The five stages, one after the other, over the small documents table."""

import corpus_pipeline
from accesslens.llm import decontaminate


def test_every_stage_takes_effect(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        seen[name] = docs
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    counts = [seen[name].count() for name, _ in corpus_pipeline.STAGES]
    assert counts[0] == 200 and counts[0] > counts[1] >= counts[2] > 0 and counts[3] == counts[4]
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    left = decontaminate.contamination_report(spark, seen["benchmark decontamination"], items)
    assert left.filter("contaminated").count() == 0


def test_odd_documents_pass_through(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", "en", "", 0), (2, "", "en", "", 0), (None, "some words here", "en", None, 15)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(r.doc_id, r.start) for r in found] == [(None, 0)]


def test_token_files_keep_the_order_of_the_mix(spark, tmp_path):
    rows = [(i * 7 % 30, f"document {i * 7 % 30}", "en", "web", 10) for i in range(90)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).repartition(4).write.parquet(f"{tmp_path}/mixed")
    mixed = [row.doc_id for path in sorted(tmp_path.glob("mixed/part-*")) for row in spark.read.parquet(str(path)).collect()]
    found = corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").orderBy("start").collect()
    assert [row.doc_id for row in found] == mixed and mixed != sorted(mixed)
