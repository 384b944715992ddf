"""Packing into training sequences: exact round trips of the token ids, and sequence counts against lower bounds."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_documents, sentence
from zipfolio.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(lengths, capacity):
    """Fewest sequences by trying every place for every piece."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= lengths[i]:
                place(i + 1, rooms[:k] + [room - lengths[i]] + rooms[k + 1:])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_fewest_sequences():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 7))]
        bound = packing.least_tokens(np.array(lengths), np.ones(len(lengths)), 12)
        least = fewest(lengths, 12)
        assert sum(lengths) <= bound <= 12 * least
        places, offsets, room = packing.best_fit(sorted(lengths, reverse=True), 12)
        assert least <= len(room) == max(places) + 1 and min(room) >= 0


def test_documents_larger_than_half_a_sequence_are_certified():
    assert packing.least_tokens(np.array([7, 7, 7, 2]), np.ones(4), 12) == 36


@pytest.mark.parametrize("group_rows", [50, 100_000])
def test_pieces_fill_sequences_without_gaps(spark, group_rows):
    rng = random.Random(2)
    lengths = [rng.choice([rng.randint(1, 30), rng.randint(40, 100)]) for _ in range(400)]
    pieces = spark.createDataFrame([(n, "p", "s") for n in lengths], "length long, part string, sequence_id string")
    rows = packing.pack_pieces(pieces, 100, group_rows).collect()
    assert Counter(r.length for r in rows) == Counter(lengths) and rows[0].part == "p"
    used = 0
    for _, sequence in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in sequence:
            assert r.offset == end
            end += r.length
        assert end <= 100
        used += 1
    bound = -(-packing.least_tokens(np.array(lengths), np.ones(len(lengths)), 100) // 100)
    assert bound <= used <= bound * (1.0 if group_rows > 400 else 1.05)


def test_sequences_give_back_the_token_ids(spark, tokenizer_file):
    docs = odd_documents(spark)
    rng = random.Random(3)
    special = ["<|endoftext|> don't", "a b ́c d", "İstanbul ΟΔΟΣ", "3.14 <|startoftext|>x",
               "so). dogs'. a.b... it's!? ... #x# 'm. ü, »., <|endoftext|>. 50%", sentence(rng, 3000)]
    docs = docs.unionByName(documents(spark, special))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((doc_id, i // 2048, i, ids[i:i + 2048].tobytes()) for i in range(0, len(ids), 2048))
    pieces = packing.token_pieces(docs, tokenizer_file).collect()
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in pieces) == want
    assert all(r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)
    sequences = packing.packed_sequences(docs, tokenizer_file).collect()
    assert all(r.n_tokens == len(r.ids) // 4 <= 2048 for r in sequences)
    assert sum(len(r.doc_ids) for r in sequences) == len(pieces)
    texts = b"".join(bytes(r.ids) for r in sequences)
    assert all(bytes(r.ids) in texts for r in pieces) and len(texts) == sum(len(r.ids) for r in pieces)


def test_words_are_forgotten_when_too_many_are_known(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    with open(tokenizer_file, encoding="utf-8") as file:
        words = packing._WordIds(file.read())
    for text in ("one two three, four", "five. one two six seven?"):
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of([text.encode()])[0], "<u4").tolist() == ids


def test_long_texts_are_tokenised_in_stretches(monkeypatch):
    monkeypatch.setattr(packing, "SLICE_BYTES", 10)
    text = b"one two  three four\nfivefivefivefive six"
    parts = list(packing._stretches(text))
    assert len(parts) == 3 and b"".join(parts) == text and all(p[-1:].isspace() for p in parts[:-1])


def test_no_documents_make_no_sequences(spark, tokenizer_file):
    docs = documents(spark, ["a"]).where(F.lit(False))
    assert packing.packed_sequences(docs, tokenizer_file).count() == 0
