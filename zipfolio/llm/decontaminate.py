"""Benchmark decontamination: documents that hold a benchmark item or a passage of one, up to a few edits.

Letters and digits count, in lower case; blanks and punctuation do not.  A passage is any run of ``PASSAGE`` such
characters of an item, so a quoted part is found wherever it begins and whatever is left out around it.  By the q-gram
lemma, m characters with at most e edits share at least m + 1 - q (e + 1) of their q-grams with the benchmark
item, all within e diagonals of one another.  Shared q-grams are counted in overlapping bands of diagonals; bands that
reach the bound are verified by an alignment that stays within the band.  Overlapping passages count as one find.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import read_table
from zipfolio.sources.store import shared_work_dir

GRAM = 10
EDIT_SHARE = 0.08
# Characters of an item that are enough for a leak, about ten words.  One more would allow a fourth edit, and then a single
# shared q-gram could no longer be told from chance.
PASSAGE = 49
# Benchmark characters searched for at once.  A larger benchmark is searched block by block over all documents.
BLOCK_CHARS = 2_000_000
TABLE_BITS = 22
LEAK = "struct<item_id: bigint, start: int, end: int, edits: int>"
LEAKS = f"array<{LEAK}>"
FAR = 1 << 30
ALIGNED_TOGETHER = 200
PASSAGES_TOGETHER = 5000
# Scores of a matching character and of an edit; their ratio is the edit share.
GAIN, LOSS = 2, 25


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case code point of every letter and digit, 0 for all else."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalnum():
            table[point] = ord(c.lower()[0])
    return table


def _fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters that count, and where they stand in the text."""
    folded = _folded()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = np.flatnonzero(folded)
    return folded[at], at


def _gram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit hash of every q-gram."""
    n = len(chars) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint32)
    total, base = np.zeros(n, np.uint32), np.uint32(0x9E3779B1)
    for k in range(q):
        total *= base
        total += chars[k:k + n]
    return total ^ (total >> np.uint32(15))


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and a sorted table of their q-grams."""

    ids: list[int]
    items: list[np.ndarray]
    sizes: np.ndarray
    edits: np.ndarray
    bounds: np.ndarray  # shared q-grams of a passage within the edit budget, at least
    grams: np.ndarray
    gram_item: np.ndarray
    gram_at: np.ndarray
    present: np.ndarray
    q: int
    passage: int | None
    passage_edits: int
    passage_bound: int


def _budget(sizes: np.ndarray, q: int, edit_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Allowed edits, and the q-grams shared within them at least."""
    edits = np.minimum((sizes * edit_share).astype(np.int64), sizes // q - 1)
    return edits, sizes + 1 - q * (edits + 1)


def index_items(rows: list[tuple[int, str | None]], q: int = GRAM, edit_share: float = EDIT_SHARE,
                passage: int | None = None) -> Benchmark:
    """The edit budget is a share of the length, and no more than leaves one shared q-gram certain.  Items with
    fewer than q characters that count hold nothing to search for.  ``passage``: so many characters of a longer item are
    searched for too; without it, whole items only."""
    folded = [(i, _fold(t or "")[0]) for i, t in rows]
    folded = [(i, t) for i, t in folded if len(t) >= q]
    sizes = np.array([len(t) for _, t in folded], np.int64)
    edits, bounds = _budget(sizes, q, edit_share)
    passage_edits, passage_bound = _budget(np.array([passage or q]), q, edit_share)
    hashes = [_gram_hashes(t, q) for _, t in folded]
    grams = np.concatenate([*hashes, np.zeros(0, np.uint32)])
    item = np.repeat(np.arange(len(folded)), [len(h) for h in hashes])
    at = np.concatenate([*[np.arange(len(h)) for h in hashes], np.zeros(0, np.int64)])
    order = np.argsort(grams, kind="stable")
    present = np.zeros(2 ** TABLE_BITS, bool)
    present[grams >> (32 - TABLE_BITS)] = True
    return Benchmark([i for i, _ in folded], [t for _, t in folded], sizes, edits, bounds, grams[order], item[order],
                     at[order], present, q, passage, int(passage_edits[0]), int(passage_bound[0]))


def _shared(chars: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of a benchmark q-gram: position in the text, item, position in the item."""
    hashes = _gram_hashes(chars, bench.q)
    at = np.flatnonzero(bench.present[hashes >> np.uint32(32 - TABLE_BITS)])
    low = np.searchsorted(bench.grams, hashes[at], "left")
    n = np.searchsorted(bench.grams, hashes[at], "right") - low
    held = np.flatnonzero(n)
    at, low, n = at[held], low[held], n[held]
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    return np.repeat(at, n), bench.gram_item[entry], bench.gram_at[entry]


def _bands(shared: tuple[np.ndarray, np.ndarray, np.ndarray], edits: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(item, first diagonal, number of diagonals, item positions in order) of the bands with enough shared q-grams."""
    near = (np.bincount(shared[1], minlength=len(bounds)) >= bounds)[shared[1]]
    at, item, place = (x[near] for x in shared)
    if not at.size:
        return
    # A band covers 2 (e + 1) diagonals and starts every e + 1, so any e + 1 neighbouring diagonals lie in one.
    band = (at - place + FAR) // (edits[item] + 1)  # shifted: a passage may begin before the text does
    found, which, n = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_inverse=True, return_counts=True)
    item, band = found >> 40, found & ((1 << 40) - 1)
    full = (n >= bounds[item])[which]
    # An item position counts once for each band, however often its q-gram is there.
    places = np.unique(which[full] << 32 | np.tile(place, 2)[full])
    n = np.bincount(places >> 32, minlength=len(found))
    end = np.cumsum(n)
    for k in np.flatnonzero(n >= bounds[item]).tolist():
        width = int(edits[item[k]]) + 1
        yield int(item[k]), int(band[k]) * width - FAR, 2 * width, places[end[k] - n[k]:end[k]] & 0xFFFFFFFF


def _passage_starts(places: np.ndarray, size: int, bench: Benchmark) -> np.ndarray:
    """Where the passages begin that hold enough of the shared q-grams at ``places`` of an item."""
    first, last = places[:len(places) - bench.passage_bound + 1], places[bench.passage_bound - 1:]
    low, high = np.maximum(last - (bench.passage - bench.q), 0), np.minimum(first, size - bench.passage)
    begun = np.zeros(size + 1, np.int64)
    np.add.at(begun, low[low <= high], 1)
    np.add.at(begun, high[low <= high] + 1, -1)
    return np.flatnonzero(np.cumsum(begun))


def _window(chars: np.ndarray, start: int, length: int) -> np.ndarray:
    """``length`` characters from ``start``, 0 where the text has none."""
    out = np.zeros(length, np.uint32)
    a, b = max(start, 0), min(start + length, len(chars))
    out[a - start:b - start] = chars[a:b]
    return out


def _align(windows: list[np.ndarray], parts: list[np.ndarray], width: np.ndarray) -> np.ndarray:
    """(fewest edits, start, end) of each part of an item within its window, on the diagonals of its band only.  All
    candidates advance together, one item character at a time; cell d of a row stands for diagonal d of the window."""
    sizes = np.array([len(p) for p in parts])
    rows, cells = int(sizes.max()), int(width.max())
    items, text = np.zeros((len(parts), rows), np.uint32), np.zeros((len(parts), rows + cells), np.uint32)
    for k, (p, w) in enumerate(zip(parts, windows, strict=True)):
        items[k, :len(p)] = p
        text[k, :len(w)] = w
    d = np.arange(cells)
    # A cell holds edits * unit + the diagonal on which the passage began.
    unit = FAR
    outside = np.where(d < width[:, None], 0, FAR * unit)
    slope = d * unit
    cost, result = d + outside, np.zeros((len(parts), 3), np.int64)
    for r in range(rows):
        skipped = np.full_like(cost, FAR * unit)
        skipped[:, :-1] = cost[:, 1:] + unit
        cost = np.minimum(cost + (text[:, r:r + cells] != items[:, r:r + 1]) * unit, skipped) + outside
        cost = np.minimum.accumulate(cost - slope, axis=1) + slope  # further characters of the text
        ended = np.flatnonzero(sizes == r + 1)
        if ended.size:
            best = cost[ended].argmin(1)
            least = cost[ended, best]
            result[ended] = np.stack([least // unit, least % unit, best + r + 1], axis=1)
    return result


def _quote(window: np.ndarray, part: np.ndarray, width: int) -> tuple[int, int, int]:
    """(edits, start, end) of the stretch of the window that quotes most of a part of an item, on ``width`` diagonals.
    A matching character earns GAIN and an edit costs LOSS, so the quote goes on over an edit only for enough text behind it."""
    unit, cells = 1 << 40, np.arange(width)
    # A cell holds the score * unit + where the quote began, as row * width + diagonal.
    slope = cells * LOSS * unit
    best, end, score = 0, (0, 0), np.zeros(width, np.int64)
    for r in range(len(part)):
        score = np.maximum(score, r * width + cells)
        skipped = np.append(score[1:], 0) - LOSS * unit
        score = np.maximum(score - (window[r:r + width] != part[r]) * LOSS * unit, skipped) + GAIN * unit
        score = np.maximum.accumulate(score + slope) - slope
        d = int(score.argmax())
        if score[d] // unit > best // unit:
            best, end = int(score[d]), (r + 1, d)
    row, d = divmod(best % unit, width)
    return (GAIN * (end[0] - row) - best // unit) // LOSS, row + d, sum(end)


def _quoted_parts(chars: np.ndarray, item: np.ndarray, bands: list[tuple[int, int, np.ndarray]], bench: Benchmark) -> list[tuple[int, int, int]]:
    """(edits, start, end) in ``chars`` of the parts of an item that its passages in these bands make up."""
    passages = []
    for first, width, places in bands:
        starts = _passage_starts(places, len(item), bench)
        for k in range(0, len(starts), PASSAGES_TOGETHER):
            some = starts[k:k + PASSAGES_TOGETHER].tolist()
            aligned = _align([_window(chars, first + p, bench.passage + width) for p in some],
                             [item[p:p + bench.passage] for p in some], np.full(len(some), width))
            passages += [(p, max(first + p + a, 0), min(first + p + b, len(chars)))
                         for p, (edits, a, b) in zip(some, aligned.tolist(), strict=True) if edits <= bench.passage_edits]
    # Each part: its passages' first and last place in the item and in the text, and their lowest and highest diagonal.
    parts: list[list[int]] = []
    for p, a, b in sorted(passages):
        part = next((x for x in reversed(parts) if p <= x[1] and x[2] <= a < x[3]), None)
        if part is None:
            parts.append([p, p + bench.passage, a, b, a - p, a - p])
        else:
            part[1:] = p + bench.passage, part[2], max(part[3], b), min(part[4], a - p), max(part[5], a - p)
    found = []
    for p, end, _, _, low, high in parts:
        first, width = low - bench.passage_edits, high - low + 1 + 2 * bench.passage_edits
        edits, a, b = _quote(_window(chars, first + p, end - p + width), item[p:end], width)
        found.append((edits, max(first + p + a, 0), min(first + p + b, len(chars))))
    return found


def _search(texts: Iterator[str | None], bench: Benchmark) -> list[list[tuple[int, int, int, int]]]:
    """(item_id, start, end, edits) of the benchmark passages in each text, in code points; of overlapping finds of an
    item a whole item comes first, then the longest."""
    found: list[list[tuple[int, int, int, int]]] = []
    waiting: list[tuple] = []
    partial: list[tuple] = []

    def add(t: int, places: np.ndarray, i: int, a: int, b: int, edits: int) -> None:
        a, b = int(places[a]), int(places[b - 1]) + 1
        if not any(x[0] == bench.ids[i] and a < x[2] and x[1] < b for x in found[t]):
            found[t].append((bench.ids[i], a, b, edits))

    def verify() -> None:
        if waiting:
            of, at, first, item, width, windows = zip(*waiting, strict=True)
            aligned = _align(windows, [bench.items[i] for i in item], np.array(width)).tolist()
            for (edits, a, b), i, _, t, places, start in sorted(zip(aligned, item, width, of, at, first, strict=True), key=lambda x: x[:2]):
                a, b = max(a + start, 0), min(b + start, len(places))
                if edits <= bench.edits[i] and a < b:
                    add(t, places, i, a, b, edits)
            waiting.clear()
        for t, chars, places, i, bands in partial:
            whole = [np.searchsorted(places, x[1:3]) for x in found[t] if x[0] == bench.ids[i]]
            # Bands whose shared q-grams all lie in a whole item say nothing new.
            bands = [b for b in bands if not any(a <= b[2][0] + b[0] + b[1] and b[2][-1] + b[0] < e for a, e in whole)]
            for edits, a, b in sorted(_quoted_parts(chars, bench.items[i], bands, bench), key=lambda x: (x[1] - x[2], x)):
                add(t, places, i, a, b, edits)
        partial.clear()

    for t, text in enumerate(texts):
        found.append([])
        chars, at = _fold(text or "")
        if bench.ids and len(chars) >= bench.q:
            shared = _shared(chars, bench)
            waiting += [(t, at, start, i, width, _window(chars, start, int(bench.sizes[i]) + width))
                        for i, start, width, _ in _bands(shared, bench.edits, bench.bounds)]
            if bench.passage:
                longer = bench.sizes > bench.passage
                quoted: dict[int, list] = {}
                for i, start, width, places in _bands(shared, np.full(len(longer), bench.passage_edits),
                                                      np.where(longer, bench.passage_bound, FAR)):
                    quoted.setdefault(i, []).append((start, width, places))
                partial += [(t, chars, at, i, bands) for i, bands in quoted.items()]
        if len(waiting) + len(partial) >= ALIGNED_TOGETHER:
            verify()
    verify()
    return [sorted(x) for x in found]


def _fills_its_lines(text: str, start: int, end: int) -> bool:
    """True when the lines of a find hold no other letters and digits."""
    after = text.find("\n", end)
    rest = text[text.rfind("\n", 0, start) + 1:start] + text[end:after if after >= 0 else len(text)]
    return not any(c.isalnum() for c in rest)


def find_leaks(text: Column, bench: Benchmark) -> Column:
    """Benchmark passages in a text: item_id, start, end and edits.  A null or short text has none.

    An item shorter than a passage may be a name or a phrase that any text can hold.  It counts only where it fills
    whole lines, as a leaked question or answer does.
    """
    short = {i for i, size in zip(bench.ids, bench.sizes.tolist(), strict=True) if bench.passage and size < bench.passage}

    @F.arrow_udf(LEAKS)
    def of(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("item_id", "start", "end", "edits"), x, strict=True)) for x in leaks
                  if x[0] not in short or _fills_its_lines(texts[row].as_py(), x[1], x[2])]
                 for row, leaks in enumerate(_search((t.as_py() for t in texts), bench))]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])))

    return of(text)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The benchmark in blocks of bounded size, fetched one partition at a time."""
    rows, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if rows and size + len(text or "") > BLOCK_CHARS:
            yield rows
            rows, size = [], 0
        rows.append((item_id, text))
        size += len(text or "")
    yield rows


def _leaks_by_block(docs: DataFrame, blocks: Iterable[list[tuple[int, str | None]]]) -> DataFrame:
    """(text_key, found): the finds in each text that has any.  Those of a block are written to the shared checkpoint folder
    before the next block is indexed, so only one index exists at a time."""
    folder = shared_work_dir(docs.sparkSession, "leaks")
    paths = []
    for number, rows in enumerate(blocks):
        found = docs.select(F.sha2("text", 256).alias("text_key"), find_leaks(F.col("text"), index_items(rows, passage=PASSAGE)).alias("leaks"))
        paths.append(f"{folder}/{number}")
        _each_leak(found, "text_key").write.parquet(paths[-1])
    # Equal texts have equal finds, which count once.
    return (docs.sparkSession.read.schema(f"text_key string, leak {LEAK}").parquet(*paths)
            .groupBy("text_key").agg(F.array_sort(F.collect_set("leak")).alias("found")))


def _each_leak(marked: DataFrame, key: str) -> DataFrame:
    """(key, leak) for every find."""
    # A plain explode would make Spark filter out empty arrays first and search every text a second time for that.
    return marked.select(key, F.explode_outer("leaks").alias("leak")).where("leak is not null")


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with an array column ``leaks`` of all benchmark passages (one of that name is replaced)."""
    blocks = _blocks(benchmark)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.withColumn("leaks", find_leaks(F.col("text"), index_items(first, passage=PASSAGE)))
    found = _leaks_by_block(docs, chain((first, second), blocks))
    return (docs.join(found, F.sha2(docs["text"], 256) == found["text_key"], "left")
            .withColumn("leaks", F.coalesce("found", F.array().cast(LEAKS))).drop("text_key", "found"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of ``docs``."""
    clean = mark_leaks(docs.withColumnRenamed("leaks", "_leaks_before"), benchmark).where(F.size("leaks") == 0)
    return clean.drop("leaks").withColumnRenamed("_leaks_before", "leaks").select(*[f"`{c}`" for c in docs.columns])


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every benchmark passage found in a document."""
    marked = mark_leaks(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return _each_leak(marked, "doc_id").select("doc_id", "leak.*")
