"""Jobs over a data folder: each reads its table, applies one operator and returns the result for every row."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm import circulant_minhash, code_search, html_text, license_scan, line_rules, mixing, packing, periodic_runs, pii, simhash, source_terms, url_filter, warc
from driftwatch.session import materialise, run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ranks_file(folder: str | None = None) -> str:
    """The byte-level BPE ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether line-first cleaning keeps it."""
    judged = line_rules.clean_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.drop("text", "clean_text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's address."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda piece: zlib.crc32(np.frombuffer(piece, "<u2").astype("<u4").tobytes())).astype("int64")

    pieces = packing.pack(table(spark, data_dir, "documents").select("doc_id", "text", "source"), ranks_file())
    return pieces.withColumn("ids_crc32", checksum("ids")).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the plain spans, and all spans."""
    found = pii.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.regexp_count("plain_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in pii.DETECTORS]
    return found.select("doc_id", *counts, F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2 and 1 takes."""
    sized = table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("hash"))
    docs = materialise(sized.withColumn("row_id", F.monotonically_increasing_id()))
    copies = mixing.mix(docs, content=["hash"]).groupBy("row_id").agg((F.max("mix_copy") + 1).alias("copies"))
    plans = mixing.source_targets(docs).withColumnRenamed("source", "name")
    planned = docs.join(plans, docs["source"].eqNullSafe(plans["name"])).join(copies, "row_id", "left")
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to a web archive and returns its records as read back."""
    folder = run_folder(spark, "archive")
    warc.write_archive(table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording in every document."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes, itself included, of every hundredth embedding among all embeddings.

    Embeddings of more than 64 components are an error: a code would hold only their beginning.
    """
    wide = F.raise_error(F.lit("a sign code holds embeddings of at most 64 components"))
    vector = F.when(F.size("embedding") > 64, wide).otherwise(F.col("embedding"))
    codes = materialise(table(spark, data_dir, "embeddings").select("vec_id", code_search.sign_code(vector).alias("code")))
    return code_search.nearest_codes(codes, codes.where("vec_id % 100 = 0"), k=10)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and near-duplicate component of every document, and whether it is the one to keep."""
    found = circulant_minhash.near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's use of words lies from the other sources of its language, and its most telling terms."""
    return source_terms.source_divergence(table(spark, data_dir, "documents"))


def periodic_text(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(*[part for field in ("start", "length", "period") for part in (r[field].cast("string"), F.lit("\n" if field == "period" else ","))]))
    wide = found.withColumns({"longest": longest, "lines": F.array_join(lines, "")})
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return wide.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
