"""The jobs and the pipeline over a small data folder, and the pipeline's stages over odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftwatch.llm import jobs

ROWS = {
    jobs.simhash_groups: "documents", jobs.document_quality: "documents", jobs.url_verdicts: "pages", jobs.personal_data: "documents",
    jobs.near_duplicate_documents: "documents", jobs.source_mix: "documents", jobs.archived_pages: "pages", jobs.page_texts: "pages", jobs.document_licenses: "documents",
}


@pytest.mark.parametrize("job", ROWS, ids=lambda job: job.__name__)
def test_one_row_for_each_input_row(spark, sf0001, job):
    assert job(spark, sf0001).count() == jobs.table(spark, sf0001, ROWS[job]).count()


def test_mix_comes_near_its_targets(spark, sf001):
    rows = jobs.source_mix(spark, sf001).groupBy("source_size", "target").agg({"taken": "sum", "size": "max"}).collect()
    for r in rows:
        assert abs(r["sum(taken)"] - r.target) <= r["max(size)"] / 2 + 1


def test_pieces_and_neighbours(spark, sf0001):
    pieces = jobs.packed_documents(spark, sf0001).collect()
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    assert jobs.nearest_vectors(spark, sf0001).where("rank = 1 and neighbor_id = query_id and distance = 0").count() > 0


def test_pipeline_stages_keep_the_columns_and_survive_odd_rows(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", None, "s", 0), (-2, "x " * 60_000, "en", None, None)], docs.schema)
    docs = docs.union(docs.limit(5)).union(odd)
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, sf0001).schema.names == docs.schema.names, name
            assert (stage(spark, rows, sf0001).count() > 0) == (rows is docs), name
        assert (corpus_pipeline.pack_sequences(spark, rows, sf0001).count() > 0) == (rows is docs)


def test_stages_keep_columns_named_like_their_own(spark, sf0001):
    names = ["row", "clean_text", "kept", "n_words", "made0", "name", "mix_size", "mix_copy", "mix_shard", "mix_place", "size", "at", "n", "key", "spans", "part"]
    docs = jobs.table(spark, sf0001, "documents")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns, name
        assert out.count() > 0 and out.where(" or ".join(f"{c} <> concat('{c} ', doc_id)" for c in names)).count() == 0, name
    assert corpus_pipeline.pack_sequences(spark, docs, sf0001).where("clean_text <> concat('clean_text ', doc_id)").count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, sf0001):
    schema = jobs.table(spark, sf0001, "documents").schema
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    ids = [(7, 0), (7, 0), (7, 1), (9, 1), (None, 1), (None, 2), (None, 2)]
    docs = spark.createDataFrame([tuple({"doc_id": i, "text": texts[t]}.get(c) for c in schema.names) for i, t in ids], schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(texts[0], 7), (texts[1], 7), (texts[2], None)])


def test_mix_counts_rows_without_id_and_rows_that_share_one(spark, tmp_path):
    rows = [(None, "s", "a b c"), (1, "s", "a b"), (1, "s", "a b c d"), (1, "t", "a"), (2, "t", None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = jobs.source_mix(spark, str(tmp_path)).collect()
    assert len(out) == len(rows) and all(r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size for r in out)
    assert sum(r.taken for r in out) >= 5


def test_whole_pipeline(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 50


def test_embeddings_wider_than_a_code_are_an_error(spark, tmp_path):
    spark.createDataFrame([(0, [1.0] * 65)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    with pytest.raises(Exception, match="at most 64 components"):
        jobs.nearest_vectors(spark, str(tmp_path)).collect()
