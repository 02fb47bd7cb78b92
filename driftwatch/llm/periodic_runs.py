"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period q, at least two periods and
``min_words`` long, that no neighbouring word extends.  Runs are found in a
grammar: Re-Pair replaces the most frequent pair of neighbouring symbols by a
new one until no pair repeats, so every repetition is one rule, however often
it occurs.  A run lies across the boundary between the two parts of exactly
one smallest symbol.  So each rule's boundary is searched once, in its own
expansion; what is found there holds at all places where the rule was used.
Runs cut off at the end of an expansion are found whole at a larger symbol,
and merging the intervals of equal period leaves the whole ones.

Only words that repeat in company can lie in a run: all others are set aside
before, which leaves most texts without any grammar to build.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.rows import add_fields, named, others

FIELDS = ("runs", "collapsed")


def re_pair(words: list[int]) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
    """The starts of the symbols left at the end, and for each rule its two parts' lengths and the places where it was used.

    A symbol is known by its first word's position, so a rule's places are
    positions in the text.  Words must be integers from 0 on.
    """
    size = len(words)
    symbol, after, before = list(words), list(range(1, size + 1)), list(range(-1, size - 1))
    span: dict[int, int] = defaultdict(lambda: 1)
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:])):
        places[pair].append(i)
    waiting = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
    heapify(waiting)
    rules, new = [], max(words, default=0)
    while waiting:
        count, pair = heappop(waiting)
        left, right = pair
        live, taken = [], -1
        for i in sorted(set(places.get(pair, ()))):
            if i != taken and symbol[i] == left and after[i] < size and symbol[after[i]] == right:
                live.append(i)
                taken = after[i]
        if len(live) < 2:
            places.pop(pair, None)
            continue
        if len(live) < -count and waiting and len(live) < -waiting[0][0]:  # rarer by now than another pair
            places[pair] = live
            heappush(waiting, (-len(live), pair))
            continue
        new += 1
        span[new] = span[left] + span[right]
        rules.append((span[left], span[right], live))
        changed = set()
        for i in live:
            j = after[i]
            k, h = after[j], before[i]
            symbol[i], symbol[j], after[i] = new, -1, k
            if k < size:
                before[k] = i
                places[new, symbol[k]].append(i)
                changed.add((new, symbol[k]))
            if h >= 0:
                places[symbol[h], new].append(h)
                changed.add((symbol[h], new))
        places.pop(pair)
        for pair in changed:
            if len(places[pair]) > 1:
                heappush(waiting, (-len(places[pair]), pair))
    starts, i = [], 0
    while i < size:
        starts.append(i)
        i = after[i]
    return starts, rules


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays of equal length share."""
    at, step = 0, 16
    while at < len(a):
        differs = a[at : at + step] != b[at : at + step]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, step = at + step, 4 * step
    return len(a)


def crossing_runs(words: np.ndarray, low: int, boundary: int, high: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs of ``words[low:high]`` that hold the words on both sides of ``boundary``.

    In such a run the word before the boundary comes back one period later, or
    the word after it was there one period earlier.  From that place on, the
    words agree with those a period away for at least one period.
    """
    later = np.flatnonzero(words[boundary:high] == words[boundary - 1]) + 1
    earlier = np.flatnonzero(words[low:boundary][::-1] == words[boundary]) + 1
    periods = np.concatenate([later, earlier])
    places = np.concatenate([np.full(len(later), boundary - 1), boundary - earlier])
    need, around = min_words // 2, np.ones(len(periods), np.int64)
    for way in (1, -1):
        open_ = np.arange(len(periods))
        for d in range(1, need):
            at = places[open_] + way * d
            inside = (at >= low) & (at + periods[open_] < high)
            open_, at = open_[inside], at[inside]
            open_ = open_[words[at] == words[at + periods[open_]]]
            if not len(open_):
                break
            around[open_] += 1
    good = around >= need
    periods, places = periods[good], places[good]
    order = np.argsort(periods, kind="stable")
    periods, places = periods[order], places[order]
    while len(periods):
        q, at = int(periods[0]), int(places[0])
        start = at - agreement(words[low:at][::-1], words[low + q : at + q][::-1])
        end = at + agreement(words[at : high - q], words[at + q : high]) + q
        periods, places = periods[1:], places[1:]
        if end - start >= max(min_words, 2 * q) and start < boundary < end:
            yield start, end, q
            new = (periods % q != 0) | (2 * periods > end - start) | (places < start) | (places + periods >= end)  # multiples of the period say nothing new
            periods, places = periods[new], places[new]


def repeated_stretches(words: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Stretches in which every word lies in a group of ``least`` words that the stretch holds twice.

    Each run of at least 2 * ``least`` words lies in one of them.
    """
    waiting = [(0, len(words))]
    while waiting:
        low, high = waiting.pop()
        count = high - low - least + 1
        if count <= least:
            continue
        part, groups = words[low:high].astype(np.uint64), np.zeros(count, np.uint64)
        for i in range(least):
            groups = groups * np.uint64(0x9E3779B97F4A7C15) + part[i : i + count] + np.uint64(1)
        _, which, times = np.unique(groups, return_inverse=True, return_counts=True)
        begins = np.flatnonzero(times[which] > 1)
        if not len(begins):
            continue
        cuts = np.flatnonzero(np.diff(begins) > least) + 1
        found = [(low + int(g[0]), low + int(g[-1]) + least) for g in np.split(begins, cuts)]
        if found == [(low, high)]:
            yield low, high
        else:
            waiting += [(a, b) for a, b in found if b - a >= 2 * least]


def find_runs(words: np.ndarray, min_words: int = 12) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs of word numbers, by start, then period."""
    found: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for low, high in repeated_stretches(words, min_words // 2):
        text = words[low:high]
        starts, rules = re_pair(text.tolist())
        for left, right, places in rules:
            if left + right >= min_words:
                first = places[0]
                for start, end, q in crossing_runs(text, first, first + left, first + left + right, min_words):
                    found[q].update((low + start - first + at, -(low + end - first + at)) for at in places)
        # The symbols left are joined two by two, as by rules that are used once.
        bounds, waiting = [*starts, len(text)], [(0, len(starts))]
        while waiting:
            a, b = waiting.pop()
            if b - a > 1 and bounds[b] - bounds[a] >= min_words:
                middle = (a + b) // 2
                waiting += [(a, middle), (middle, b)]
                for start, end, q in crossing_runs(text, bounds[a], bounds[middle], bounds[b], min_words):
                    found[q].add((low + start, -(low + end)))
    runs = []
    for q, intervals in found.items():
        reached = -1
        for start, end in sorted(intervals):
            if -end > reached:
                runs.append((start, -end, q))
                reached = -end
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(text: str | None, min_words: int = 12) -> tuple[list[int], list[int], list[int], str]:
    """Starts, lengths and periods of a text's runs, and its words with each run cut to its first period."""
    words = (text or "").encode().split()
    number = dict(zip(words, range(len(words))))
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    runs = find_runs(numbers, min_words)
    if runs:
        keep = np.ones(len(words), bool)
        for start, end, q in runs:
            keep[start + q : end] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return [s for s, _, _ in runs], [e - s for s, e, _ in runs], [q for *_, q in runs], b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_words: int = 12, text: str = "text") -> DataFrame:
    """``docs`` with ``runs array<(start, length, period)>`` and ``collapsed``, the text with each run cut to its first period.

    Words are runs of characters other than ASCII white space, counted from 0,
    and ``collapsed`` joins them by single spaces.  Runs have at least
    ``min_words`` words (an even number) and two periods.  Null and empty texts
    have no runs and collapse to an empty text.  Rows are judged each by
    itself, so repeated rows stay, and no rows give no rows.  Columns named
    ``runs`` and ``collapsed`` are replaced.
    """
    parts = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"
    kept = docs.select(F.struct(*others(docs, FIELDS)).alias("row"), named(text).alias("text"))
    found = add_fields(kept, lambda t: collapse(t, min_words), parts, ["text"])
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select("row.*", runs.alias("runs"), "collapsed")
