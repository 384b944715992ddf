"""Packing tokenised documents into training sequences of fixed length by bound-certified best fit.

Pieces of documents are dealt into partitions, and each partition is packed by best-fit decreasing.  A
dual-feasible function gives a lower bound for the sequences that any packing of a partition needs.  What a
partition uses beyond its bound is its gap: the documents of its emptiest sequences, which hold the gap, are
exchanged with those of other partitions and packed again, until the number of sequences equals the bound of
the whole corpus or a round saves none.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zipfolio.llm.texts import SLICE_BYTES, materialise, read_table, slices

CAPACITY = 2048
END_ID = 0
# Pieces packed together in one task.
GROUP_ROWS = 50_000
# Words whose ids a Python worker remembers from task to task, in about 300 MB.
KNOWN_WORDS = 1_500_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
_PLACE_SCHEMA = "row long, length long, sequence_id long, offset long, exchanged boolean"
# Punctuation that often ends a word; no special token of a tokenizer ends in it.
CLOSING = b"!#$%*,.:;?"
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


class _WordIds:
    """Token ids by word, each word being tokenised once.  Ids are unsigned 32-bit numbers."""

    def __init__(self, settings: str):
        self.tokenizer = Tokenizer.from_str(settings)
        self.known: dict[bytes, bytes] = {}

    def of(self, texts: list[bytes]) -> list[bytes]:
        """Ids of whole texts.  Bytes split at the six ASCII blanks only."""
        words = [text.split() for text in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: set[bytes]) -> None:
        known, new = self.known, words.difference(self.known)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = words
        stems = {w: s for w in new if len(s := w.rstrip(CLOSING)) < len(w) and s[-1:].isalnum()}
        whole = list(new.difference(stems).union(stems.values(), (w[len(s):] for w, s in stems.items())).difference(known))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in whole], add_special_tokens=False)
        known.update((w, array("I", e.ids).tobytes()) for w, e in zip(whole, found, strict=True))
        known.update((w, known[s] + known[w[len(s):]]) for w, s in stems.items())


def _stretches(text: bytes) -> Iterator[bytes]:
    """The text in stretches of about ``SLICE_BYTES`` that end at blanks."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + SLICE_BYTES)
        end = blank.end() if blank else len(text)
        yield text[start:end]
        start = end


@functools.lru_cache(maxsize=1)
def _word_ids(settings: str) -> _WordIds:
    return _WordIds(settings)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, in pieces of at most ``capacity`` tokens; only longer documents are cut.

    Columns: doc_id, piece (from 0), start (the document's tokens before the piece), length, ids (unsigned 32-bit
    little-endian) and ids_crc32.  ``end_id`` closes each document, so a null or empty text is one piece of one token.
    Every row is a document of its own, repeated or without an id.

    Words are tokenised one by one, without their closing punctuation.  So the tokenizer must be one that drops white space
    and joins neither what white space separates nor a letter or digit to punctuation after it.
    """
    settings = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        word_ids = _word_ids(settings.value)
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                rows, texts = [], [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part]
                # A slice is many texts, or one that can be longer than a slice.
                found = word_ids.of(texts) if len(texts) > 1 else [b"".join(word_ids.of([s])[0] for s in _stretches(texts[0]))]
                for doc_id, ids in zip(batch["doc_id"].slice(at, len(part)).to_pylist(), found, strict=True):
                    ids += end
                    rows += [(doc_id, i, s // 4, len(ids[s:s + step]) // 4, ids[s:s + step], zlib.crc32(ids[s:s + step]))
                             for i, s in enumerate(range(0, len(ids), step))]
                at += len(part)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def least_tokens(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A lower bound for the room, in tokens, of the sequences that hold ``counts`` pieces of each length.

    For a threshold t up to half the capacity, pieces that leave less than t free fill their sequence, pieces
    shorter than t count nothing, and the others count their length; the bound is the largest sum over all t.
    """
    many = np.bincount(lengths, weights=counts, minlength=capacity + 1).astype(np.int64)
    above = np.cumsum(many[::-1])[::-1]  # pieces of at least a length
    tokens = np.append(np.cumsum((many * np.arange(capacity + 1))[::-1])[::-1], 0)
    t = np.arange(1, capacity // 2 + 1)
    full = capacity - t + 1
    return int(max(tokens[0], (above[full] * capacity + tokens[t] - tokens[full]).max(initial=0)))


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best fit for pieces in the given order: each goes to the fullest sequence that still takes it.  Returns the
    sequence and offset of every piece, and the room left in each sequence."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some sequence has room for r more tokens
    places, offsets, room = [], [], []
    for n in lengths:
        fitting = rooms >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            at = with_room[r].pop()
            if not with_room[r]:
                rooms ^= 1 << r
        else:
            r, at = capacity, len(room)
            room.append(capacity)
        places.append(at)
        offsets.append(capacity - r)
        room[at] = r - n
        if r > n:
            with_room[r - n].append(at)
            rooms |= 1 << (r - n)
    return places, offsets, room


def _packer(capacity: int, first_id: int) -> Callable[[pa.Table], pa.Table]:
    """A function that packs one partition; ``exchanged`` marks the pieces of the emptiest sequences that hold its gap."""
    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row", "ascending")])
        lengths = group["length"].to_numpy()
        places, offsets, room = map(np.array, best_fit(lengths.tolist(), capacity))
        gap = len(room) * capacity - least_tokens(lengths, np.ones(len(lengths)), capacity)
        emptiest = np.argsort(-room, kind="stable")
        held_before = np.cumsum(room[emptiest]) - room[emptiest]
        exchanged = np.zeros(len(room), bool)
        exchanged[emptiest[held_before < gap]] = True
        return pa.table({"row": group["row"], "length": group["length"],
                         "sequence_id": first_id + (group["part"][0].as_py() << 24) + places,
                         "offset": offsets, "exchanged": exchanged[places]})

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` (length from 1 to ``capacity``, and any other columns) with the sequence_id that takes each piece and
    its offset there; columns of these names are replaced.  Sequences are filled from 0 without gaps.

    A partition holds about ``group_rows`` pieces whatever their content; an empty table gives an empty result.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset", "_row").withColumn("_row", F.monotonically_increasing_id()))
    waiting = pieces.select(F.col("_row").alias("row"), "length")
    sizes = waiting.groupBy("length").agg(F.count("*").alias("n")).toPandas()  # a row for each length at most
    n_rows = int(sizes["n"].sum())
    bound = -(-least_tokens(sizes["length"].to_numpy(int), sizes["n"].to_numpy(int), capacity) // capacity)
    done, n_done, n_before = [], 0, None
    for turn in range(1 << 14):
        parts = max(1, -(-n_rows // group_rows))
        packed = materialise(
            waiting.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts))).groupBy("part")
            .applyInArrow(_packer(capacity, turn << 48), _PLACE_SCHEMA))
        starts = F.col("offset") == 0
        n_all, n_exchanged, n_rows = packed.agg(
            F.count_if(starts), F.count_if(starts & F.col("exchanged")), F.count_if("exchanged")).first()
        if parts == 1 or n_done + n_all <= bound or (n_before is not None and n_all >= n_before) or not n_rows:
            done.append(packed)
            break
        done.append(packed.where("not exchanged"))
        waiting = packed.where("exchanged").select("row", "length")
        n_done, n_before = n_done + n_all - n_exchanged, n_exchanged
    places = functools.reduce(DataFrame.unionByName, done).select(F.col("row").alias("_row"), "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row")


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The training sequences: sequence_id, n_tokens, doc_ids (of its pieces, in order) and ids, the token ids."""
    placed = pack_pieces(token_pieces(docs, tokenizer_file, capacity, end_id), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"), "doc_id")))
    return (placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"),
                    F.unhex(F.array_join("parts.ids", "")).alias("ids")))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.  The tokenizer is by default word_bpe_49k.json
    in the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file).drop("ids"))
