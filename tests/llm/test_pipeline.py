"""Every stage keeps the documents' columns and acts on what it was given."""

import corpus_pipeline
from ledgerflow.llm.secrets import MASK


def test_stages_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.columns == docs.columns and after.schema.simpleString() == docs.schema.simpleString()
        docs = spark.createDataFrame(after.collect(), after.schema)
        seen[name] = docs.toPandas()
    good, single, clean, mixed = seen.values()
    assert 0.7 * 1000 < len(good) < 1000 and len(single) < len(good) and single.doc_id.is_unique
    assert clean.text.str.contains(MASK, regex=False).any() and not clean.text.str.contains(r"token = \"[0-9a-f]{20}").any()
    masked = clean[clean.text.str.contains(MASK, regex=False)]
    assert len(clean) == len(single) and (masked.n_chars == masked.text.str.len()).all()
    assert mixed.doc_id.duplicated().any() and set(mixed.doc_id) <= set(clean.doc_id)


def test_whole_run(spark, tiny):
    rows = corpus_pipeline.run(spark, tiny).collect()
    assert rows and all(len(r.token_ids) == r.n_tokens for r in rows)


def test_empty_table(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny)
    assert docs.count() == 0
