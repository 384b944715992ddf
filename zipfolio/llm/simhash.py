"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; two documents are linked when their fingerprints differ in at most ``radius``
bits.  Links are found with structured bit masks: bit i gets a vector of radius + 1 binary digits, and the
mask of a non-zero vector v keeps the bits whose vector has an odd number of ones in common with v.  Any
``radius`` differing bits have vectors that leave some v with an even number in common with each of them,
so under that mask the two fingerprints are equal.  Every pair within the radius therefore meets in a bucket.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.components import connected_components
from zipfolio.llm.texts import materialise, read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints of one bucket that a task compares with one another; larger buckets are parted by further masks.
BUCKET = 10_000
# Parts to which the copies of one text are dealt when they meet their group.
COPY_PARTS = 64

_BYTE_ROWS = np.arange(8) * 256
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BIT_VALUES = np.uint64(1) << np.arange(64, dtype=np.uint64)


def _fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and only ASCII blanks split
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - width + 1)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts[:last].tolist(), (ends[-last:] - 1).tolist(), strict=True)),
                         np.uint64, last)
    per_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_ROWS).ravel(), minlength=2048)
    set_in = (per_byte.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(_BIT_VALUES[2 * set_in > last].sum(dtype=np.uint64).view(np.int64))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text, as a signed long.

    A-Z are lower-cased; shingles are ``shingle_words`` consecutive words joined by a space, repeats
    included, or all words when there are fewer.  A bit is 1 when it is set in over half of the shingles'
    hashes.  A null text and one without words have fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def covering_masks(radius: int, bits: int = 64, level: int = 0) -> list[int]:
    """2^(radius + 1) - 1 masks; any two ``bits``-bit numbers that differ in at most ``radius`` bits are equal
    under at least one of them.  Each level deals the bits anew, so that masks of two levels share few of them."""
    top = 2 ** (radius + 1)
    places = random.Random(level).sample(range(bits), bits)
    vectors = [1 + i % (top - 1) for i in places]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, top)]


def _spanning_links(prints: np.ndarray, start: int, radius: int) -> Iterator[np.ndarray]:
    """Links within the radius that connect all fingerprints that such links connect, without listing every pair.
    Links are pairs of places, counted from ``start``."""
    places = np.arange(start, start + prints.size)
    while prints.size > 1:
        reached, prints, places = [(prints[0], places[0])], prints[1:], places[1:]
        while reached and prints.size:
            one, place = reached.pop()
            near = np.bitwise_count(prints ^ one) <= radius
            if near.any():
                reached.extend(zip(prints[near], places[near], strict=True))
                yield np.stack([np.full(near.sum(), place), places[near]])
                prints, places = prints[~near], places[~near]


def _link_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket; the rows arrive sorted by bucket, and a bucket may span batches."""
    kept = None
    for last, batch in _with_last(batches):
        part = pa.Table.from_batches([batch])
        part = part if kept is None else pa.concat_tables([kept, part])
        buckets = part["bucket"].to_numpy()
        prints = part["print"].to_numpy().view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
        cuts = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(prints)]))
        if not last:
            kept, starts, ends = part.slice(int(starts[-1])), starts[:-1], ends[:-1]
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        links = [np.stack([pairs, pairs + 1])]
        links += [x for i in np.flatnonzero(ends - starts > 2)
                  for x in _spanning_links(prints[starts[i]:ends[i]], starts[i], radius)]
        a, b = (part.select(["id", "print"]).take(pa.array(x)).combine_chunks() for x in np.concatenate(links, axis=1))
        if a.num_rows:
            columns = [side[c].chunk(0) for side in (a, b) for c in ("id", "print")]
            yield pa.RecordBatch.from_arrays(columns, ["a_id", "a_print", "b_id", "b_print"])


def _with_last(items: Iterator) -> Iterator[tuple[bool, object]]:
    """Each non-empty batch with a mark on the last one."""
    held = None
    for x in items:
        if x.num_rows:
            if held is not None:
                yield False, held
            held = x
    if held is not None:
        yield True, held


def link_fingerprints(prints: DataFrame, radius: int = MAX_BITS, most: int = BUCKET) -> DataFrame:
    """Links (a, b) between distinct fingerprints (id, print) that connect exactly those that pairs within
    ``radius`` bits connect.  Each end is a struct that sorts by id, those without an id last.

    Buckets of more than ``most`` fingerprints are parted by the masks of the next level, under which each close
    pair meets again.  A level halves the bits in which a bucket's fingerprints can differ, so few levels are
    needed, and work grows with the number of fingerprints.
    """
    most = max(most, 2 ** (radius + 1))  # smaller buckets have fewer pairs than parting them makes copies
    rest, level, found = prints.select("id", "print", F.lit(0).cast("long").alias("bucket")), 0, []
    while True:
        masks = [m - 2 ** 64 if m >= 2 ** 63 else m for m in covering_masks(radius, level=level)]
        # Two buckets whose hashes are equal are searched as one; links are checked bit by bit.
        buckets = [F.xxhash64("bucket", F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]
        keyed = rest.select("id", "print", F.explode(F.array(*buckets)).alias("bucket"))
        sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        met = materialise(keyed.join(sizes, "bucket"))
        found.append(met.where(F.col("n") <= most).select("bucket", "id", "print"))
        rest, level = met.where(F.col("n") > most).drop("n"), level + 1
        if rest.isEmpty():
            break

    def end(side: str) -> Column:
        number = F.col(f"{side}_id")
        return F.struct(number.isNull().alias("no_id"), number.alias("id"), F.col(f"{side}_print").alias("print")).alias(side)

    return (reduce(DataFrame.unionAll, found).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _link_buckets(batches, radius), "a_id bigint, a_print bigint, b_id bigint, b_print bigint")
            .select(end("a"), end("b")).distinct())


def _linked(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables: every document (doc_id, doc_key, print); every fingerprint with its first document (print, id,
    doc_key); and the root of each fingerprint that links join to a group with an earlier document (print, root).

    Documents with an id come first, by id; the others follow, ordered by hashes of their text."""
    marked = materialise(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"),
                                     fingerprint(F.col("text"), shingle_words).alias("print")))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), "doc_key")).alias("first")
    prints = materialise(marked.groupBy("print").agg(first).select("print", "first.id", "first.doc_key"))
    roots = connected_components(link_fingerprints(prints, max_bits)).select("node.print", "root")
    return marked, prints, roots


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, doc_key, print (the fingerprint), group_print (equal for linked documents)
    and component_id, the smallest doc_id that links reach.

    Documents with equal fingerprints are handled as one until the end.  doc_key identifies a document by id
    and text.  A null doc_id takes no part in the minimum; a group without any id has a null component_id.
    """
    marked, prints, roots = _linked(docs, shingle_words, max_bits)
    grouped = (prints.join(roots, "print", "left")
               .select("print", F.coalesce("root.print", "print").alias("group_print"),
                       F.coalesce("root.id", "id").alias("component_id")))
    # Copies of one text can be a large share of all documents: they are dealt to parts, and each part meets its group.
    marked = marked.withColumn("part", F.pmod("doc_key", F.lit(COPY_PARTS)))
    parts = marked.select("print", "part").distinct().join(grouped, "print")
    return marked.join(parts, ["print", "part"]).select("doc_id", "doc_key", "print", "group_print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: of each linked group the one with the smallest doc_id stays, whole and
    with all its columns.  Documents without an id come last, ordered by hashes of their text; a row that
    repeats another counts once."""
    _, prints, roots = _linked(docs, shingle_words, max_bits)
    chosen = prints.join(roots, "print", "left_anti").select(F.col("doc_key").alias("_doc_key"))
    return (docs.withColumn("_doc_key", F.xxhash64("doc_id", "text")).join(chosen, "_doc_key", "left_semi")
            .dropDuplicates(["_doc_key"]).drop("_doc_key"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
