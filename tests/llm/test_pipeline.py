import corpus_pipeline
from cases import documents, made_up_rows


def test_stages_keep_the_columns_and_take_odd_rows(spark, tmp_path):
    for name, rows in (("odd", made_up_rows()), ("none", [])):
        docs = documents(spark, rows)
        for i, (stage, apply) in enumerate(corpus_pipeline.STAGES):
            out = str(tmp_path / f"{name}-{stage}")
            apply(spark, docs, None).write.parquet(out)
            found = spark.read.parquet(out)
            assert i == 4 or found.columns == docs.columns
            docs = found
        assert (docs.count() > 0) == bool(rows)
