"""Packing of tokenised documents into fixed-length sequences with a controlled mixture of sources.

Sources take turns as in deficit round-robin: in every round, by default one
sequence long, a source earns tokens in proportion to its target share.  Its
documents form one run of tokens, which is cut wherever the balance is spent,
so every sequence holds the sources in their target shares.  A source that
earns very little saves up for a few rounds instead of sending crumbs.  After
r rounds a source with quantum q has sent r * q tokens.  That makes the turns
a running sum per source instead of a loop: balances carry across sequences
and across partitions, and no task has to see all of a source.

The pieces in the order of their turns form one stream of tokens, which is
cut every ``length`` tokens.  Only the last sequence can need padding.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.rows import named, others, small_batches
from driftwatch.operators.ordered import running_sums
from driftwatch.session import materialise

#: How byte-level BPE of this family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: This text in a document is one token of its own.
END_TEXT = "<|endoftext|>"
#: A source saves up until it can send this part of a sequence.
LEAST_PART = 1 / 32
FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset", "ids")


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str, end_id: int) -> Callable[[str], bytes]:
    """A function giving a text's token ids, then the end id, as little-endian 16-bit integers.

    The file lists the ranks of all ordinary tokens.  The text ``END_TEXT``
    stands for the one special token, whose id comes after theirs.
    """
    lines = Path(ranks_file).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_TEXT: max(ranks.values()) + 1}
    if special[END_TEXT] >= 1 << 16:
        raise ValueError("token ids must fit in 16 bits")
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special).encode_to_numpy
    end = np.array([end_id], "<u2").tobytes()
    return lambda text: encode(text, allowed_special="all").astype("<u2").tobytes() + end


def source_shares(tokens: DataFrame, targets: Mapping[str | None, float] | None) -> list[tuple[str | None, float]]:
    """Every source with its share of each round; by default its share of all tokens.

    One row per source reaches the driver: sources are data sets, not sites.
    """
    sizes = {r.source: r.n for r in tokens.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    weights = {s: (targets or {}).get(s, 0) if targets else n for s, n in sizes.items()}
    total = sum(weights.values()) or 1
    if targets and any(w <= 0 for w in weights.values()):
        raise ValueError("every source needs a positive target")
    return [(s, weights[s] / total) for s in sorted(weights, key=lambda s: (s is None, s or ""))]


def pack(
    docs: DataFrame,
    ranks_file: str,
    end_id: int = 1,
    length: int = 2048,
    sequences_per_round: int = 1,
    targets: Mapping[str | None, float] | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per piece of a document: ``docs`` without its text, and where the piece lies.

    ``start`` counts the document's ids before the piece, ``length`` those in
    it, ``doc_tokens`` all with the end id; ``sequence_id`` and ``offset``
    place it; ``ids`` holds its ids as little-endian 16-bit integers.  Every
    ``sequences_per_round`` sequences hold the sources in their shares.  With
    ``targets`` (weights by source) rounds follow them until a source runs
    dry; without, all sources last to the end.

    Null and empty texts are one end id.  A NULL source is a source of its
    own, repeated rows are packed each, and no rows give no sequences.
    Columns with the names in ``FIELDS`` are replaced.
    """
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = tokenizer(ranks_file, end_id)
        for batch in texts:
            yield batch.map(ids, na_action=None)

    small_batches(docs.sparkSession)
    encoded = F.pandas_udf(encode, "binary").asNondeterministic()
    rest = others(docs, [text, *FIELDS])
    rows = docs.select(F.struct(*rest).alias("row"), named(key).alias("key"), named(source).cast("string").alias("source"), encoded(F.coalesce(named(text), F.lit(""))).alias("ids"))
    tokens = materialise(rows.withColumn("n", (F.octet_length("ids") / 2).cast("long")).withColumn("at", F.monotonically_increasing_id()))

    sizes = tokens.select("key", "at", "source", "n")
    turns = []
    for i, (name, share) in enumerate(source_shares(sizes, targets)):
        earned = max(length * sequences_per_round * share, 1e-9)
        every = math.ceil(max(1.0, length * LEAST_PART) / earned)  # rounds between its turns
        turns.append((name, i, every, every * earned))
    quanta = docs.sparkSession.createDataFrame(turns, "name string, turn int, every long, quantum double")
    sent = running_sums(sizes, ["source"], "key", ["n"], tiebreak=["at"]).withColumn("before", F.col("cum_n") - F.col("n"))
    # Turn k sends its source's tokens from ceil(k * quantum) on; a document may take part in one turn more on each side than the division tells.
    parts = (
        sent.join(quanta, sent["source"].eqNullSafe(quanta["name"]))
        .select("*", F.explode(F.expr("sequence(greatest(0L, floor(before / quantum) - 1), floor(cum_n / quantum) + 1)")).alias("k"))
        .select("at", "turn", "before", F.expr("k * every + turn % every").alias("round"), F.expr("greatest(before, ceil(k * quantum))").alias("sent"), F.expr("least(cum_n, ceil((k + 1) * quantum))").alias("until"))
        .where("sent < until")
        .select("at", "turn", "round", "sent", F.expr("sent - before").alias("skip"), F.expr("until - sent").alias("size"))
    )
    stream = running_sums(parts, [], "round", ["size"], tiebreak=["turn", "sent"])
    placed = stream.groupBy("at").agg(F.collect_list(F.struct("skip", "size", (F.col("cum_size") - F.col("size")).alias("first"))).alias("parts"))

    def cut(part):
        """The pieces of a part of a document, one for each sequence that it reaches into."""
        first, end = part["first"], part["first"] + part["size"]

        def piece(sequence):
            begin = F.greatest(first, sequence * length)
            size = F.least(end, (sequence + 1) * length) - begin
            start = part["skip"] + begin - first
            return F.struct(
                start.alias("start"), size.alias("length"), F.col("n").alias("doc_tokens"), sequence.alias("sequence_id"), (begin - sequence * length).alias("offset"),
                F.substring("ids", (2 * start + 1).cast("int"), (2 * size).cast("int")).alias("ids"),
            )

        return F.transform(F.sequence(F.floor(first / length), F.floor((end - 1) / length)), piece)

    return tokens.join(placed, "at").select("row", F.inline(F.flatten(F.transform("parts", cut)))).select("row.*", *FIELDS)
