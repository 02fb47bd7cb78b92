from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer as Plain

from driftwatch.llm import packing


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Plain.from_file(f"{folder}/byte_bpe_50k.json")
    return f"{folder}/byte_bpe_50k.tiktoken", lambda t: plain.encode(t or "", add_special_tokens=False).ids + [1]


def test_ids_are_those_of_the_tokenizer_file(files):
    ranks, slow = files
    rnd, fast = random.Random(2), packing.tokenizer(ranks, 1)
    pieces = ["word", "x", " ", " ", "  ", "\n", "\t", "\r\n", "\v", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "'s", "12", "½", "é", "e\u0301", "ßen", "!!", "|", "<|endoftext|>", "I'll", "日本", "🙂"]
    for _ in range(20_000):
        text = "".join(rnd.choices(pieces, k=rnd.randrange(12)))
        assert np.frombuffer(fast(text), "<u2").tolist() == slow(text), repr(text)


def test_every_id_lies_in_one_piece_and_sources_keep_their_shares(spark, files):
    ranks, slow = files
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choices(["alpha", "beta", "x", "gamma-ray"], k=rnd.randrange(60))), "big" if i % 3 else None if i % 2 else "small", 9) for i in range(600)]
    rows += [(1000, None, "small", 9), (1001, "", "small", 9), (1002, "long " * 3000, "big", 9), (5, "twice", "big", 9), (5, "twice", "big", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, offset int").repartition(5)
    out = packing.pack(docs, ranks, length=64, sequences_per_round=8).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in out:
        assert len(r.ids) == 2 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u2").tolist()))
    for n, pieces in sequences.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 64 or n == max(sequences)
    for i, text, *_ in rows[5:-2]:
        if i != 5:
            assert sum((ids for _, ids in sorted(texts[i])), []) == slow(text)
    assert sum(len(ids) for _, ids in texts[5]) == len(slow(rows[5][1])) + 2 * len(slow("twice"))
    total = sum(r.length for r in out)
    share = sum(r.length for r in out if r.source == "small") / total
    half = sum(r.length for r in out if r.source == "small" and r.sequence_id < max(sequences) / 2) / (total / 2)
    assert abs(share - half) < 0.05


def test_every_sequence_holds_the_sources_in_their_shares(spark, files):
    rnd = random.Random(5)
    rows = [(i, "alpha " * rnd.randrange(1, 400), ["a", "a", "a", "b", "b", None][i % 6]) for i in range(240)] + [(900, "beta " * 9000, "b"), (901, "gamma " * 40, "few")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    held, total = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for r in packing.pack(docs, files[0], length=256).collect():
        held[r.sequence_id][r.source] += r.length
        total[r.source] += r.length
    assert len(held) > 100
    for n, sources in held.items():
        for source, size in total.items():
            assert n == max(held) or abs(sources[source] / 256 - size / sum(total.values())) < 0.05, (n, source)


def test_no_rows(spark, files):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string, source string"), files[0]).count() == 0
