"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before it kept: quality
rules, near-duplicate removal, redaction of personal data, mixing of the
sources, and packing.  Each stage's result is written as Parquet and read
again by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm import jobs, line_rules, mixing, packing, pii, simhash
from driftwatch.session import materialise


def with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The rows in the struct ``row`` with a new text, and its length where they have one."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and failing lines from the others.

    Null and empty texts fail.  Repeated rows are judged each, columns of any
    name are kept, and no rows give no rows.
    """
    judged = line_rules.clean_lines(docs.select(F.struct("*").alias("row"), "text")).where("kept")
    return with_text(judged, docs.columns, F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group; equal repeated rows become one.

    Ids may be missing or shared by different texts, so a row goes by its id
    and its text's hash; rows without an id come last in their group.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")).alias("name")
    groups = simhash.near_duplicate_groups(docs.select(name, "text"), key="name")
    first = groups.where("name = component_id").select("name").distinct()
    return docs.select(F.struct("*").alias("row"), name).join(first, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind.

    Null and empty texts stay.  Repeated rows are treated each, columns of any
    name are kept, and no rows give no rows.
    """
    return with_text(pii.redact(docs.select(F.struct("*").alias("row"), "text")), docs.columns, F.col("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources' words meet their weights, in shuffled order.

    A null source is one of its own, and a null or empty text has size 0.
    Repeated rows are drawn each, columns of any name are kept, and no rows
    give no rows.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", jobs.word_count(F.col("text")).alias("size"))
    return mixing.shuffled(mixing.mix(rows)).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, one row per piece of a document.

    Null and empty texts are one end token.  Repeated rows are packed each,
    columns named like the result's are replaced, and no rows give no rows.
    """
    return packing.pack(docs, jobs.ranks_file())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir))
    return docs
