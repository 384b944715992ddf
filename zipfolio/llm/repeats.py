"""Removal of passages that repeat anywhere in the corpus, found with the Burrows-Wheeler transform.

A byte goes when some string of ``length`` bytes that covers it also starts earlier.  The work is cut so that equal
strings always meet:

1. Every string of ``length`` bytes has an anchor, its leftmost ``ANCHOR``-byte part with the smallest hash.  Neighbouring
   strings with the same anchor form a segment.  Equal strings have equal anchors at equal places.
2. Segments are dealt by anchor.  Of segments with equal bytes only the first is compared further; all strings of
   the others have started earlier.  Segments whose anchor occurs nowhere else are done.
3. Tasks join the remaining segments of their anchors, sort the suffixes and build the transform.  Breadth-first
   backward extension finds the places where neighbouring suffixes share 0, 1, 2, ... bytes and stops below
   ``length``: suffixes that no such place parts begin with equal strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import materialise, read_table

LENGTH = 100
ANCHOR = 32
# Bytes of segments that one transform covers; segments of one anchor always stay together.
TRANSFORM_BYTES = 1_000_000
STOP = 0xFF  # never part of UTF-8
NO_ID = 2 ** 63 - 1
SEGMENTS = "anchor bigint, bytes_hash bigint, doc_id bigint, doc_key bigint, start int, n int"
MARKS = "doc_key bigint, start int, n int, anchor bigint"


def _segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, number of strings, anchor hash) of every segment of a text."""
    size, window = len(data), length - ANCHOR + 1
    words = np.ndarray((size - 7,), "<u8", data, strides=(1,))
    hashes = np.zeros(size - ANCHOR + 1, np.uint64)
    for k in range(0, ANCHOR, 8):
        hashes ^= words[k:k + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    # Minimum of every window: the end of one block and the start of the next.
    blocks = np.pad(hashes, (0, -len(hashes) % window), constant_values=np.uint64(2 ** 64 - 1)).reshape(-1, window)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = size - length + 1
    least = np.minimum(after[:strings], upto[window - 1:window - 1 + strings])
    moved = (least[1:] != least[:-1]) | (hashes[:strings - 1] == least[:-1])
    start = np.concatenate(([0], np.flatnonzero(moved) + 1))
    return start, np.diff(start, append=strings), least[start]


def _cut_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        found = []
        for doc_id, doc_key, text in zip(*[batch[c] for c in ("doc_id", "doc_key", "text")], strict=True):
            data = (text.as_py() or "").encode()
            if len(data) >= length:
                start, n, anchor = _segments(data, length)
                ends = (start + n + length - 1).tolist()
                bytes_hash = np.fromiter((digest(data[a:b]) for a, b in zip(start.tolist(), ends, strict=True)), np.uint64, len(n))
                found.append((anchor.view(np.int64), bytes_hash.view(np.int64), np.full(len(n), doc_id.as_py()),
                              np.full(len(n), doc_key.as_py()), start.astype(np.int32), n.astype(np.int32)))
        if found:
            columns = _settle_copies(*[np.concatenate(c) for c in zip(*found, strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             ["anchor", "bytes_hash", "doc_id", "doc_key", "start", "n"])


def _settle_copies(anchor: np.ndarray, bytes_hash: np.ndarray, doc_id: np.ndarray, doc_key: np.ndarray, start: np.ndarray,
                   n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments before they are dealt by anchor.  Of equal segments within one batch only the first has to be compared with the
    rest of the corpus.  The others are copies for certain: a negative n says so, and their own place deals them, so that a
    passage that comes very often does not gather in one task.  Segments of a repeated row are left out."""
    order = np.lexsort((start, doc_key, doc_id, bytes_hash, anchor))
    here, before = order[1:], order[:-1]
    copy = (anchor[here] == anchor[before]) & (bytes_hash[here] == bytes_hash[before])
    repeated = copy & (doc_key[here] == doc_key[before]) & (start[here] == start[before])
    kept = np.ones(len(order), bool)
    kept[here[repeated]] = False
    copies = here[copy]
    anchor[copies] = doc_key[copies] + start[copies]
    bytes_hash[copies] = 0
    n[copies] *= -1
    return tuple(c[kept] for c in (anchor, bytes_hash, doc_id, doc_key, start, n))  # in document order, which compresses well


def _mark_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor, bytes, document and start.  Yields later copies of a segment, without an anchor, and
    the first of equal segments where an anchor has several different ones.  Holds one row between batches."""
    def rows_of(columns: np.ndarray, compare: bool) -> pa.RecordBatch:
        anchor, _, key, start, n = columns
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                                           pa.array(anchor, mask=np.full(len(key), not compare))], ["doc_key", "start", "n", "anchor"])

    last = np.zeros((5, 0), np.int64)
    first, shared = last, False  # the newest first segment, and whether its anchor had one before
    for batch in batches:
        rows = np.stack([batch[c].to_numpy() for c in ("anchor", "bytes_hash", "doc_key", "start", "n")]).astype(np.int64)
        copies, rows = rows[:, rows[4] < 0], rows[:, rows[4] > 0]
        copies[4] *= -1
        yield rows_of(copies, False)
        if not rows.shape[1]:
            continue
        both = np.concatenate([last, rows], axis=1)
        same = np.concatenate([np.zeros(1 - last.shape[1], bool), (both[:2, 1:] == both[:2, :-1]).all(0)])
        repeated = np.concatenate([np.zeros(1 - last.shape[1], bool), (both[:4, 1:] == both[:4, :-1]).all(0)])  # a repeated row
        yield rows_of(rows[:, same & ~repeated], False)
        last = rows[:, -1:]
        firsts = np.concatenate([first, rows[:, ~same]], axis=1)
        if firsts.shape[1]:
            next_too = firsts[0, 1:] == firsts[0, :-1]
            before = np.concatenate(([shared], next_too))
            yield rows_of(firsts[:, :-1][:, before[:-1] | next_too], True)
            first, shared = firsts[:, -1:], bool(before[-1])
    if shared:
        yield rows_of(first, True)


def _sorted(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their positions; equal keys by position."""
    bits = len(keys).bit_length()
    if key_bits + bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting plain numbers is several times as fast as sorting positions.
    packed = np.sort(keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64))
    return packed >> np.uint64(bits), (packed & np.uint64((1 << bits) - 1)).astype(np.int64)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, each up to the next STOP; equal ones by position.  Doubles the compared length each round."""
    size, done = len(text), 5
    bits = size.bit_length()
    stops = np.flatnonzero(text == STOP)
    left = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(size)  # bytes before the suffix's end
    padded = np.concatenate([text, np.full(7, STOP, np.uint8)])
    keys = np.ndarray((size,), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64) >> np.uint64(24)
    keys &= ~np.uint64(0) << (8 * np.clip(done - 1 - left, 0, done)).astype(np.uint64)  # nothing counts behind a STOP
    keys, order = _sorted(keys, 8 * done)
    while True:
        open_ = np.flatnonzero(left >= done)
        if not open_.size:
            return order
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], keys[1:] != keys[:-1])))
        keys = rank << np.uint64(bits)
        keys[open_] |= rank[open_ + done]
        keys, order = _sorted(keys, 2 * bits)
        done *= 2


def equal_starts(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For sorted suffixes, where the first ``length`` bytes differ from the suffix before.

    An interval holds the suffixes that begin with one string.  The interval of a longer string c + w follows from
    that of w: it holds the suffixes one byte further left whose first byte is c.  The end of an interval of a string of
    k bytes is a place where neighbours share fewer than k bytes; only ends that are new are followed up.
    """
    size = len(text)
    before = text[order - 1]  # the transform
    by_byte = np.argsort(before, kind="stable")
    to = np.empty(size, np.int64)
    to[by_byte] = np.arange(size)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, previous = np.full(size, size), np.full(size, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    parted = np.zeros(size + 1, bool)
    parted[0] = True
    low, high = np.zeros(1, np.int64), np.full(1, size)
    for depth in range(length):
        n = high - low
        each = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        if depth:
            usable = before[each] != STOP
            first = each[usable & (previous[each] < np.repeat(low, n))]
            last = each[usable & (following[each] >= np.repeat(high, n))]
        else:
            first, last = each[previous[each] < 0], each[following[each] >= size]
        low, high = np.sort(to[first]), np.sort(to[last]) + 1
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
        if not low.size:
            break
    return parted[:size]


def _repeated_strings(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Ranges of strings in first segments that start earlier in another segment.  A segment that comes several times, from
    repeated rows, counts once."""
    places = np.stack([rows["doc_key"].to_numpy(), rows["start"].to_numpy()])
    order = np.lexsort(places)
    again = (places[:, order[1:]] == places[:, order[:-1]]).all(0)
    if again.any():
        rows = rows.take(np.sort(order[np.append(True, ~again)]))
    parts = rows["data"].to_pylist()
    text = np.frombuffer(b"".join(p + b"\xff" for p in parts), np.uint8)
    order = suffix_order(text)
    group = np.cumsum(equal_starts(text, order, length))
    sizes = np.array([len(p) + 1 for p in parts])
    begin = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(parts)), sizes)[order]
    place = order - begin[of]
    whole = place <= sizes[of] - 1 - length
    of, place, group = of[whole], place[whole], group[whole]
    doc_id, doc_key, start = (rows[c].to_numpy() for c in ("doc_id", "doc_key", "start"))
    at = start[of] + place
    sort = np.lexsort((at, doc_key[of], doc_id[of], group))
    later = sort[1:][group[sort[1:]] == group[sort[:-1]]]
    of, at = of[later], at[later]
    sort = np.lexsort((at, of))
    of, at = of[sort], at[sort]
    cut = np.concatenate(([0], np.flatnonzero((of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1)) + 1))[:len(of)]
    return pa.RecordBatch.from_arrays([pa.array(doc_key[of[cut]]), pa.array(at[cut].astype(np.int32)),
                                       pa.array(np.diff(cut, append=len(of)).astype(np.int32))], ["doc_key", "start", "n"])


def _compare_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor."""
    kept, size = [], 0
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        bounds = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]))
        data = batch["data"]
        widths = np.array([len(x.as_buffer()) for x in data])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if size >= TRANSFORM_BYTES and kept[-1]["anchor"][-1].as_py() != anchors[a]:
                yield _repeated_strings(pa.Table.from_batches(kept), length)
                kept, size = [], 0
            kept.append(batch.slice(a, b - a))
            size += int(widths[a:b].sum())
    if size:
        yield _repeated_strings(pa.Table.from_batches(kept), length)


def _extract(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that are to be compared."""
    names = ["anchor", "doc_id", "doc_key", "start", "data"]
    for batch in batches:
        for doc_id, doc_key, text, marks in zip(*[batch[c] for c in ("doc_id", "doc_key", "text", "marks")], strict=True):
            data, marks = text.as_py().encode(), marks.values
            start, n = marks.field("start"), marks.field("n").to_pylist()
            parts = [data[a:a + k + length - 1] for a, k in zip(start.to_pylist(), n, strict=True)]
            yield pa.RecordBatch.from_arrays([marks.field("anchor"), pa.array([doc_id.as_py()] * len(n), pa.int64()),
                                              pa.array([doc_key.as_py()] * len(n), pa.int64()), start, pa.array(parts, pa.binary())], names)


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_key, strings): for each document with repeats, ranges (start, n) of byte positions where a string starts
    that also starts earlier.  ``docs`` has doc_id, doc_key and text; documents without an id come last.

    The texts are dealt by doc_key for the second look at them.  A caller that joins the result to ``docs`` dealt in the
    same way, and with these columns only, makes Spark use one shuffle of the texts for both.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    segments = docs.select(order, "doc_key", "text").mapInArrow(lambda b: _cut_texts(b, length), SEGMENTS)
    marks = (segments.repartition("anchor").sortWithinPartitions("anchor", "bytes_hash", "doc_id", "doc_key", "start")
             .select("anchor", "bytes_hash", "doc_key", "start", "n").mapInArrow(_mark_segments, MARKS))
    marks = materialise(marks.groupBy("doc_key").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("marks")))
    open_marks = (marks.select("doc_key", F.filter("marks", lambda m: m["anchor"].isNotNull()).alias("marks"))
                  .where(F.size("marks") > 0))
    compared = (docs.repartition("doc_key").join(open_marks, "doc_key").select(order, "doc_key", "text", "marks")
                .mapInArrow(lambda b: _extract(b, length), "anchor bigint, doc_id bigint, doc_key bigint, start int, data binary")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(lambda b: _compare_segments(b, length), "doc_key bigint, start int, n int"))
    copies = marks.select("doc_key", F.explode(F.filter("marks", lambda m: m["anchor"].isNull())).alias("m"))
    return (compared.unionByName(copies.select("doc_key", "m.start", "m.n"))
            .groupBy("doc_key").agg(F.collect_list(F.struct("start", "n")).alias("strings")))


def _covered(strings: pa.Scalar, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the strings cover."""
    if not strings.is_valid:
        return []
    start = strings.values.field("start").to_numpy().astype(np.int64)
    end = start + strings.values.field("n").to_numpy() + length - 1
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    cut = np.concatenate(([True], start[1:] > end[:-1]))
    return list(zip(start[cut].tolist(), end[np.append(cut[1:], True)].tolist(), strict=True))


def _without(text: str | None, runs: list[tuple[int, int]]) -> bytes:
    data, out, done = (text or "").encode(), [], 0
    for a, b in runs:
        out.append(data[done:a])
        done = b
    return b"".join([*out, data[done:]])


def remaining_text(text: Column, strings: Column, length: int = LENGTH) -> Column:
    """struct(n_removed, n_spans, kept_sha256, kept) of a text without the strings; kept leaves out characters of which
    only some bytes remain."""
    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())])

    @F.arrow_udf("struct<n_removed: bigint, n_spans: bigint, kept_sha256: string, kept: string>")
    def of(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, s in zip(texts, found, strict=True):
            runs = _covered(s, length)
            kept = _without(t.as_py(), runs)
            out.append({"n_removed": sum(b - a for a, b in runs), "n_spans": len(runs),
                        "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept.decode(errors="ignore")})
        return pa.array(out, kind)

    return of(text, strings)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text and more) with a struct column ``remaining``.

    "Earlier" means a smaller doc_id, or the same document and an earlier byte.  A null text is empty.  Rows that repeat
    one another in id and text count as one document and get the same result.
    """
    keyed = docs.withColumn("_doc_key", F.xxhash64("doc_id", "text"))
    found = repeated_strings(keyed.select("doc_id", "text", F.col("_doc_key").alias("doc_key")), length)
    joined = keyed.repartition("_doc_key").join(found.select(F.col("doc_key").alias("_doc_key"), F.col("strings").alias("_strings")), "_doc_key", "left")
    return joined.withColumn("remaining", remaining_text(F.col("text"), F.col("_strings"), length)).drop("_doc_key", "_strings")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    docs = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "remaining.n_removed",
                       "remaining.n_spans", "remaining.kept_sha256")
