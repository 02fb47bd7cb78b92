"""How far the word use of each source lies from the other sources of its language.

Every partition folds its documents into hash stripes: for a term, the number
of documents that hold it and its occurrences in each source.  Stripes are
handed on whenever a bounded number of counts is held, and merged by
language and term, so a frequent term sends one row per partition, not one
per occurrence.  The merged stripes directly give the terms' shares and
divergences; texts are read once.

A divergence of two shares p and q is (p - q)^2 / (p + q), in whole numbers
of a billionth, so results don't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.llm.rows import named, small_batches
from driftwatch.session import materialise

#: Shares are counted in this fraction of all occurrences.
SCALE = 1_000_000_000
#: Terms are runs of ASCII letters, here lower-cased, and of all characters beyond ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
STRIPES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.list_(pa.string())), ("n", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))])
#: The stripe under this name lists all sources of a language, also those without any term.
ALL_SOURCES = ""


def stripes(batches: Iterator[pa.RecordBatch], held: int = 400_000) -> Iterator[pa.RecordBatch]:
    """Stripes of all documents ``(lang, source, text)`` of a partition; about ``held`` counts are kept at a time."""
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def merged() -> Iterator[pa.RecordBatch]:
        rows = [(lang, term, source, n, docs[lang, source][term]) for (lang, source), terms in uses.items() for term, n in terms.items()]
        names, terms, sources, ns, held_in = zip(*rows)
        flat = pa.table({"lang": pa.array(names, pa.string()), "term": pa.array(terms, pa.binary()).cast(pa.string()), "source": pa.array(sources, pa.string()), "n": pa.array(ns, pa.int64()), "docs": pa.array(held_in, pa.int64())})
        grouped = flat.group_by(["lang", "term"], use_threads=False).aggregate([("source", "list"), ("n", "list"), ("docs", "list")])
        yield from grouped.select(["lang", "term", "source_list", "n_list", "docs_list"]).rename_columns(STRIPES.names).cast(STRIPES).to_batches(20_000)
        uses.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(TERM_BYTES).split()
            uses[lang, source].update(terms)
            uses[lang, source][ALL_SOURCES.encode()] = 0
            docs[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > held:
            yield from merged()
    if uses:
        yield from merged()


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of ``n`` among ``total`` occurrences of ``terms`` terms, at least 1.  Decimals keep it exact for any count."""
    scaled = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, (total + 2 * terms).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def merged_stripes(docs: DataFrame, min_docs: int, lang: str, source: str, text: str) -> DataFrame:
    """``(lang, term, n, uses array<(source, n)>)`` of all terms in at least ``min_docs`` documents, and :data:`ALL_SOURCES`."""
    small_batches(docs.sparkSession)
    blank = F.lit("")
    clean = docs.select(*[F.coalesce(named(c).cast("string"), blank).alias(name) for c, name in ((lang, "lang"), (source, "source"))], F.coalesce(named(text), blank).cast("binary").alias("text"))
    folded = clean.mapInArrow(stripes, "lang string, term string, source array<string>, n array<long>, docs array<long>")
    counts = folded.repartition("lang", "term").select("lang", "term", F.inline(F.arrays_zip("source", "n", "docs")))
    merged = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return materialise(whole.where((F.col("docs") >= min_docs) | (F.col("term") == ALL_SOURCES)).drop("docs"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets every source apart within its language.

    Part ``pair`` compares the source with each other source of its language
    over all kept terms, those in at least ``min_docs`` of the language's
    documents.  Part ``term`` lists the ``top`` terms that the source uses more
    than its language as a whole.  Both are ranked by value, ties by item.

    Null languages, sources and texts count as empty.  Repeated rows count
    each, further columns are ignored, and no documents give no rows.  A
    source without any kept term still has its pairs; a language's list of
    sources travels with its terms, so sources are data sets, not sites.
    """
    merged = merged_stripes(docs, min_docs, lang, source, text)
    kept = merged.where(F.col("term") != ALL_SOURCES)
    sources = merged.where(F.col("term") == ALL_SOURCES).select("lang", F.inline("uses")).drop("n")
    held = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = sources.join(held, ["lang", "source"], "left").groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    langs = materialise(groups.join(sizes, "lang", "left").select("lang", "groups", F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total"))

    found = F.map_from_entries("uses")
    shares = F.transform("groups", lambda g, i: F.struct(i.alias("i"), F.coalesce(F.try_element_at(found, g["source"]), F.lit(0)).alias("n")))
    shares = F.transform(shares, lambda u: F.struct(u["i"], u["n"], share(u["n"], F.col("groups")[u["i"]]["total"], F.col("terms")).alias("p")))
    terms = kept.join(langs, "lang").select("lang", "term", "groups", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"), shares.alias("shares"))

    def partners(u: Column) -> Column:
        """Each pair with a source that uses the term, once."""
        others = F.filter("shares", lambda v: (v["i"] > u["i"]) | ((v["n"] == 0) & (v["i"] < u["i"])))
        return F.transform(others, lambda v: F.struct(F.least(u["i"], v["i"]).alias("a"), F.greatest(u["i"], v["i"]).alias("b"), divergence(u["p"], v["p"]).alias("f")))

    users = F.filter("shares", lambda u: u["n"] > 0)
    sums = terms.select("lang", F.inline(F.flatten(F.transform(users, partners)))).groupBy("lang", "a", "b").agg(F.sum("f").alias("f"), F.count("*").alias("used"))
    each = langs.select("lang", "terms", F.posexplode("groups").alias("i", "g"), "groups").select("lang", "terms", "i", "g", F.posexplode("groups").alias("j", "h")).where("i <> j")
    unused = divergence(*[share(F.lit(0), F.col(f"{x}.total"), F.col("terms")) for x in "gh"])
    value = F.when(F.col("terms") > 0, F.coalesce("f", F.lit(0)) + (F.col("terms") - F.coalesce("used", F.lit(0))) * unused).otherwise(0)
    pairs = each.withColumns({"a": F.least("i", "j"), "b": F.greatest("i", "j")}).join(sums, ["lang", "a", "b"], "left").select("lang", F.col("g.source"), F.lit("pair").alias("part"), F.col("h.source").alias("item"), value.alias("value"))
    own = terms.select("lang", "groups", "term", "q", F.inline(users)).where("p > q").select("lang", F.col("groups")[F.col("i")]["source"].alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
