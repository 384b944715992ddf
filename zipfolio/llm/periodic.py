"""Periodic runs: stretches of a text that repeat the same words four times or more in a row.

A run is a maximal stretch of words with smallest period q that is at least 4 q and at least 6 words long.
The word ids of a text are compressed into a grammar by Re-Pair: the most frequent pair of neighbours becomes
a new symbol until no pair occurs twice, and what is left is joined into one tree.  Every run crosses the
boundary between the two halves of some symbol, so the runs crossing each symbol's boundary are computed
once, carried to all places that the symbol derives, and merged into maximal intervals.

Most text holds no run and never reaches the grammar.  Any three neighbouring words inside a run occur at least
three times in it, so a text is cut wherever three words are rarer than that within their stretch, again
and again until nothing changes.  That loses no run.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import slices

TIMES = 4
SHORTEST = 6

RUNS_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUNS_ARROW = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                         ("collapsed", pa.string())])
_BUCKET_BITS = 22


def repeating_stretches(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) that hold every run.  ``words`` are word hashes and ``texts`` the number of each word's
    text.  Rare triples are recognised by counts of hash buckets, which can only be too high."""
    mix = words.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    triple = (mix[:-2] * np.uint64(0xBF58476D1CE4E5B9) + mix[1:-1]) * np.uint64(0x94D049BB133111EB) + mix[2:]
    at = np.flatnonzero(texts[:-2] == texts[2:])
    while at.size:
        stretch = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        bucket = ((triple[at] + stretch.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
                  >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
        often = np.bincount(bucket)[bucket] >= TIMES - 1
        often &= np.bincount(stretch)[stretch] >= SHORTEST - 2
        if often.all():
            starts = np.flatnonzero(np.diff(stretch, prepend=-1))
            ends = np.append(starts[1:], at.size) - 1
            return list(zip(at[starts].tolist(), (at[ends] + 3).tolist(), strict=True))
        at = at[often]
    return []


def grammar(words: list[int]) -> list[tuple[int, int]]:
    """Rules (left, right) of the symbols after the words: rule i derives symbol ``max(words) + 1 + i``, and the last
    one derives the whole text of two words or more.  Of equally frequent pairs the oldest is replaced first, which
    keeps the tree shallow."""
    symbols = list(words)
    following, before = list(range(1, len(words) + 1)), list(range(-1, len(words) - 1))
    places, count = defaultdict(list), defaultdict(int)
    for at, pair in enumerate(pairwise(words)):
        places[pair].append(at)
        count[pair] += 1
    queue = [(-n, age, pair) for age, (pair, n) in enumerate(count.items()) if n > 1]
    heapq.heapify(queue)
    age, rules, new = len(count), [], max(words) + 1
    while queue:
        n, _, pair = heapq.heappop(queue)
        now = count[pair]
        if now != -n:
            if now > 1:
                age += 1
                heapq.heappush(queue, (-now, age, pair))
            continue
        made = {}
        for at in places.pop(pair):
            after = following[at]
            if symbols[at] != pair[0] or after >= len(symbols) or symbols[after] != pair[1]:
                continue
            left, right = before[at], following[after]
            symbols[at], symbols[after] = new, -1
            following[at] = right
            if right < len(symbols):
                before[right] = at
                count[pair[1], symbols[right]] -= 1
                made[new, symbols[right]] = None
                places[new, symbols[right]].append(at)
                count[new, symbols[right]] += 1
            if left >= 0:
                count[symbols[left], pair[0]] -= 1
                made[symbols[left], new] = None
                places[symbols[left], new].append(left)
                count[symbols[left], new] += 1
        count.pop(pair)
        rules.append(pair)
        new += 1
        for made_pair in made:
            if count[made_pair] > 1:
                age += 1
                heapq.heappush(queue, (-count[made_pair], age, made_pair))
    row = [s for s in symbols if s >= 0]
    while len(row) > 1:
        joined = []
        for left, right in zip(row[::2], row[1::2], strict=False):
            rules.append((left, right))
            joined.append(new)
            new += 1
        row = joined + row[len(row) // 2 * 2:]
    return rules


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays of equal length."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at:at + step] != b[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(a)


def _crossing_runs(ids: np.ndarray, words: list[int], places: dict[int, list[int]], start: int, middle: int,
                   end: int) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) within ``start`` to ``end`` that hold the words on both sides of ``middle``.

    Such a run has two periods on one side of the middle, so the word next to the middle comes again one period
    away on that side.
    """
    found: list[tuple[int, int, int]] = []

    def extend(q: int, at: int) -> int:
        """The run of period q through words ``at`` and ``at + q``; returns how far it reaches from the middle."""
        low = at - _agreeing(ids[start:at][::-1], ids[start + q:at + q][::-1])
        high = at + q + _agreeing(ids[at:end - q], ids[at + q:end])
        if low < middle < high and high - low >= max(SHORTEST, TIMES * q):
            found.append((low, high, q))
            return high - middle if at == middle else middle - low
        return 0

    same = places[words[middle]]
    i = bisect_left(same, middle + 1)
    while i < len(same) and middle + 2 * (q := same[i] - middle) <= end:
        k = min(q, 8)
        reach = extend(q, middle) if words[middle:middle + k] == words[middle + q:middle + q + k] else 0
        # Inside a run, longer periods of at most half its reach are only multiples of its period.
        i = max(i + 1, bisect_left(same, middle + reach // 2 + 1))
    same = places[words[middle - 1]]
    i = bisect_left(same, middle - 1) - 1
    while i >= 0 and middle - 2 * (q := middle - 1 - same[i]) >= start:
        k = min(q, 8)
        reach = extend(q, middle - 1 - q) if words[middle - k:middle] == words[middle - q - k:middle - q] else 0
        i = min(i - 1, bisect_left(same, middle - 1 - reach // 2) - 1)
    runs: list[tuple[int, int, int]] = []
    for low, high, q in sorted(set(found), key=lambda r: r[2]):
        if not any(a <= low and high <= b for a, b, _ in runs):  # otherwise a shorter period holds there
            runs.append((low, high, q))
    return runs


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a list of word numbers, by start, then period."""
    if len(words) < SHORTEST:
        return []
    ids, places = np.array(words), defaultdict(list)
    for at, w in enumerate(words):
        places[w].append(at)
    rules, first = grammar(words), max(words) + 1
    sizes = [1] * first
    for left, right in rules:
        sizes.append(sizes[left] + sizes[right])
    derived: list[list[int]] = [[] for _ in rules]
    derived[-1].append(0)
    intervals = []
    for symbol in range(len(rules) - 1, -1, -1):
        starts, (left, right) = derived[symbol], rules[symbol]
        derived[symbol] = []
        size = sizes[left]
        if left >= first:
            derived[left - first] += starts
        if right >= first:
            derived[right - first] += [s + size for s in starts]
        if sizes[first + symbol] >= SHORTEST:
            at = starts[0]
            for low, high, q in _crossing_runs(ids, words, places, at, at + size, at + sizes[first + symbol]):
                here = np.array(starts) - at
                intervals.append(np.stack([np.full(len(starts), q), here + low, -(here + high)]))
    if not intervals:
        return []
    runs, reached, period = [], 0, 0
    for q, low, high in sorted(zip(*np.concatenate(intervals, axis=1).tolist(), strict=True)):
        if q != period or -high > reached:
            runs.append((low, -high - low, q))
            period, reached = q, -high
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapse(texts: pa.Array) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Runs and collapsed text of each text of a slice."""
    # Bytes split at the six ASCII blanks only, so these are exactly the words.
    words = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in texts]
    counts = [len(w) for w in words]
    first = np.cumsum([0] + counts)
    hashes = np.fromiter((hash(w) for text in words for w in text), np.int64, int(first[-1]))
    numbers = np.repeat(np.arange(len(words)), counts)
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for start, end in repeating_stretches(hashes, numbers) if len(hashes) >= SHORTEST else ():
        text = int(numbers[start])
        known: dict[bytes, int] = {}
        start, end = start - int(first[text]), end - int(first[text])
        found = find_runs([known.setdefault(w, len(known)) for w in words[text][start:end]])
        runs[text] += [(start + at, n, q) for at, n, q in found]
    for text, found in runs.items():
        kept = np.ones(len(words[text]), bool)
        for at, n, q in found:
            kept[at + q:at + n] = False
        words[text] = [w for w, k in zip(words[text], kept.tolist(), strict=True) if k]
    return [(runs.get(i, []), b" ".join(w).decode()) for i, w in enumerate(words)]


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs``, each with start (word number from 0), length and period in words, by start, then period;
    and ``collapsed``, the text without what a run repeats, its words joined by single spaces.

    A word is a run of characters other than space and the control characters tab to carriage return.  A null text and
    one without words have no runs and collapse to an empty text.
    """
    @F.arrow_udf(RUNS_TYPE)
    def of(texts: pa.Array) -> pa.Array:
        rows = [row for part in slices(texts) for row in _collapse(part)]
        return pa.array([{"runs": [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], "collapsed": text}
                         for runs, text in rows], _RUNS_ARROW)

    return of(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run with the greatest length in periods (of several the first, then the one
    with the shortest period; nulls without any run), and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("periodic")).select("doc_id", "periodic.*")
    strongest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("times"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", strongest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
