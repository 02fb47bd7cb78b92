"""Allow or block web addresses: rules first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path.  It is trained on a small labelled table of made-up addresses
that ships with the library, or on one of your own.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from csv import DictReader
from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.rows import others

#: (host, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
FIELDS = ("host", "path", "rule", "verdict", "block_probability")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; NULL fields when none does.

    A rule fits its host and all subdomains when the path starts as the
    rule's does.  The rules are part of the query's expressions, so the list
    is meant for hundreds of them.
    """
    found = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def ngrams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Character n-grams of the host, and of the path, each marked with its part."""

    def grams(mark: str, part: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(part) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(part, i, F.lit(n))))

    edged = {"h": F.concat(F.lit("."), host, F.lit(".")), "p": F.concat(path, F.lit(" "))}
    return F.concat(*[grams(mark, part, n) for mark, part in edged.items() for n in sizes])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The shipped training table: ``url``, ``blocked`` (1 or 0)."""
    with Path(__file__).with_name("labelled_urls.csv").open(encoding="utf-8") as rows:
        return spark.createDataFrame([(r["url"], float(r["blocked"])) for r in DictReader(rows)], "url string, blocked double")


def train(labelled: DataFrame, buckets: int = 1 << 14, regularisation: float = 0.01) -> PipelineModel:
    """Fits the classifier to ``labelled (url, blocked)``, a small table."""
    rows = labelled.select(ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"), F.col("blocked").cast("double").alias("label"))
    steps = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(regParam=regularisation, standardization=False, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(rows.coalesce(1))


def filter_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, the rule that fits, the verdict (allow or block) and the classifier's probability.

    The longest fitting rule decides, else the classifier does.  A null
    address or one without ``://`` has an empty host and path, so no rule
    fits it.  Columns with the names in ``FIELDS`` are replaced; repeated
    rows are answered each.
    """
    kept = pages.select(F.struct(*others(pages, FIELDS)).alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    scored = model.transform(kept.withColumn("grams", ngrams(F.col("host"), F.col("path"))))
    judged = scored.select("row", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("found"), vector_to_array("probability")[1].alias("block_probability"))
    verdict = F.coalesce("found.verdict", F.when(F.col("block_probability") > threshold, "block").otherwise("allow"))
    return judged.select("row.*", "host", "path", "found.rule", verdict.alias("verdict"), "block_probability")
