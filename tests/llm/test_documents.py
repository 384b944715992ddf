"""The document operators against plain Python versions, on small tables with odd rows."""

import collections
import hashlib
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, odd_documents, sentence
from zipfolio.llm import decontaminate, language, mixing, privacy, quality, repeats, simhash


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def removed_bytes(docs, length=100):
    """Digest of what is left of each document, string by string."""
    seen, left = set(), {}
    for doc_id, text in docs:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            if part in seen:
                covered[at:at + length] = b"\1" * length
            seen.add(part)
        left[doc_id] = sum(covered), hashlib.sha256(bytes(b for b, c in zip(data, covered, strict=True) if not c)).hexdigest()
    return left


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    shared = [sentence(rng, 40) for _ in range(3)]
    texts = [sentence(rng, 20) + rng.choice(shared)[rng.randint(0, 60):] + sentence(rng, 10) for _ in range(25)]
    texts += [None, "", "Ab " * 200, texts[0], texts[1][:150], "é" * 150, "x"]
    docs = documents(spark, texts)
    got = repeats.remove_repeats(docs).select("doc_id", "remaining.*").collect()
    want = removed_bytes(sorted(((i if i < len(texts) - 1 else 10 ** 9), t) for i, t in enumerate(texts)))
    assert {(10 ** 9 if r.doc_id is None else r.doc_id): (r.n_removed, r.kept_sha256) for r in got} == want
    doubled = repeats.remove_repeats(docs.unionByName(docs)).select("doc_id", "remaining.*").collect()
    assert sorted(map(str, doubled)) == sorted(map(str, got + got))


def test_backward_extension_parts_suffixes_that_differ():
    rng = random.Random(3)
    for _ in range(60):
        text = b"".join(bytes(rng.choices(b"ab", k=rng.randint(0, 25))) + b"\xff" for _ in range(rng.randint(1, 5)))
        order = repeats.suffix_order(np.frombuffer(text, np.uint8))
        ends = [text[p:text.index(b"\xff", p) + 1] for p in order]
        assert ends == sorted(ends)
        parted = repeats.equal_starts(np.frombuffer(text, np.uint8), order, 4)
        assert all(parted[i] == (a[:4] != b[:4]) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False), 1)
                   if min(len(a), len(b)) > 4)


def test_covering_masks_meet_every_pair_within_the_radius():
    rng = random.Random(4)
    masks = simhash.covering_masks(4)
    deeper = simhash.covering_masks(4, level=1)
    for _ in range(2000):
        changed = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(not changed & m for m in masks) and any(not changed & m for m in deeper)
    assert max((~(a | b) % 2 ** 64).bit_count() for a in masks for b in deeper) < 32


@pytest.mark.parametrize("most", [32, simhash.BUCKET])
def test_links_connect_what_close_pairs_connect(spark, most):
    rng = random.Random(5)
    prints = {0}
    for _ in range(12):
        one = rng.getrandbits(64)
        for _ in range(12):
            prints.add(one)
            one ^= sum(1 << b for b in rng.sample(range(64), 3))
    # Many fingerprints that differ in few places fill large buckets.
    one, places = rng.getrandbits(64), rng.sample(range(64), 24)
    prints |= {one ^ sum(1 << b for b in rng.sample(places, rng.randint(3, 9))) for _ in range(600)}
    prints = sorted(prints)
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    table = spark.createDataFrame([(None if i % 7 == 0 else i, p - 2 ** 64 if p >= 2 ** 63 else p) for i, p in enumerate(prints)],
                                  "id bigint, print bigint")
    links = [(r.a.print % 2 ** 64, r.b.print % 2 ** 64) for r in simhash.link_fingerprints(table, 4, most).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    found = {p: p for p in prints}
    for a, b in links:
        old, new = found[a], found[b]
        found = {p: new if g == old else g for p, g in found.items()}
    assert all((found[a] == found[b]) == (group[a] == group[b]) for a in prints for b in prints)


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_plain_python(spark):
    rng = random.Random(19)
    texts = [None, "", "One", "ONE", "É one\x0btwo", "two words"]
    for _ in range(12):
        words = sentence(rng, rng.choice([5, 60, 400])).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "other"
    rng.shuffle(texts)
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {(i if i < len(texts) - 1 else None): plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.print % 2 ** 64 for r in rows} == prints and len(rows) == len(texts)
    for row in rows:
        reached, ahead = {row.doc_id}, [row.doc_id]
        while ahead:
            one = prints[ahead.pop()]
            near = {i for i, p in prints.items() if i not in reached and (p ^ one).bit_count() <= 4}
            reached |= near
            ahead += near
        assert row.component_id == min((i for i in reached if i is not None), default=None)


def test_near_copies_leave_one_document(spark):
    rng = random.Random(6)
    text = sentence(rng, 400)
    docs = documents(spark, [text, sentence(rng, 80), text, text + " more.", None, "", sentence(rng, 90)])
    kept = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 0), (False, 1), (False, 4), (True, None)]


def test_quality_counts_and_lines(spark):
    rng = random.Random(7)
    good = "\n".join(sentence(rng, 15) for _ in range(6))
    texts = [good, "Home | News | Shop | About us\n" + good, "Home | News | Shop | About | Help | Jobs | Press | Terms " * 3,
             "again and again it says so " * 8, None, "", "too short.", " ".join(w + "!!" for w in good.split())]
    rows = quality.judge_documents(documents(spark, texts)).collect()
    for row in rows:
        words = words_of(row.text)
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (row.quality.n_words, row.quality.n_repeat_words) == (len(words), len(covered))
    assert [r.quality.kept for r in rows] == [True, True, False, False, False, False, False, False]
    assert rows[1].quality.clean_text == good
    plan = quality.judge_documents(documents(spark, texts))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_a_phrase_in_a_long_paragraph_removes_nothing(spark):
    paragraph = "The new privacy policy of the museum was discussed at length " + "by people who came to listen and to talk " * 2 + "all evening."
    texts = ["Read our privacy policy.\n" + paragraph, paragraph]
    rows = quality.judge_documents(documents(spark, texts), max_repeat_percent=100).collect()
    assert [r.quality.clean_text for r in rows] == [paragraph] * 2 and all(r.quality.kept for r in rows)


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(17)
    parts = ["one two three four five ", "# note | x\n", "\n", "same line\n", "\t", "é$ <b>&amp; ", "word. "]
    texts = [None, "", *["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(60)]]
    for row in quality.judge_documents(documents(spark, texts)).collect():
        words, text = words_of(row.text), row.text or ""
        lines = [line for line in text.split("\n") if words_of(line)]
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (row.quality.word_chars, row.quality.n_symbols, row.quality.n_dup_lines, row.quality.base_failed) == (
            sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def targets_of(sizes):
    """Targets by the rule: weights 5, 2, 1 in turn share 150% of all sizes; what passes 2 times a source goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        rest = {s: left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        over = {s: 2.0 * sizes[s] for s in rest if rest[s] > 2 * sizes[s]}
        if not over:
            return full | rest
        full |= over


def test_mix_targets_follow_the_rule_and_wordless_documents_are_taken_once(spark):
    rng = random.Random(18)
    sources = [rng.choice(["a", "b", "b", "b", "Z", "é", None]) for _ in range(300)]
    docs = documents(spark, ["" if i % 9 == 0 else sentence(rng, rng.randint(1, 60)) for i in range(300)], sources)
    rows = mixing.mix_documents(docs).select("source", "mix.*").collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r.source] += r["size"]
    want = targets_of(sizes)
    assert all(abs(r.target - want[r.source]) < 1e-6 * r.target for r in rows)
    assert {r.copies for r in rows if r["size"] == 0} == {1}


def test_mix_reaches_targets(spark):
    rng = random.Random(8)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    docs = documents(spark, [None if i % 50 == 0 else sentence(rng, rng.choice([3, 20, 20, 90])) for i in range(600)], sources)
    rows = mixing.mix_documents(docs).select("source", "mix.*").collect()
    for source in {"a", "b", "c", None}:
        own = [r for r in rows if r.source == source]
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - own[0].target) <= 90 and all(0 <= r.copies <= 2 for r in own)
        assert own[0].source_size == sum(r["size"] for r in own)
    repeated = mixing.repeat_documents(docs)
    assert repeated.count() == sum(r.copies for r in rows)


def test_leaks_are_found_up_to_the_edit_budget():
    rng = random.Random(9)
    for _ in range(150):
        item = "".join(rng.choices("abcdef", k=rng.randint(10, 90)))
        bench = decontaminate.index_items([(7, item), (8, None), (9, "short")])
        changed = list(item)
        for place in rng.sample(range(len(item)), min(len(item), int(bench.edits[0]) + rng.randint(-1, 1)) if bench.edits[0] else 0):
            changed[place] = "z"
        edits = changed.count("z")
        text = "".join(rng.choices("uvwxy", k=30)) + ", ".join("".join(changed)) + "".join(rng.choices("uvwxy", k=30))
        found = decontaminate._search([text, None, ""], bench)
        assert bool(found[0]) == (edits <= bench.edits[0]) and found[1:] == [[], []]
        assert not found[0] or found[0][0][3] == edits


def test_quoted_parts_of_items_are_found():
    rng = random.Random(11)
    size = decontaminate.PASSAGE
    for _ in range(150):
        item = "".join(rng.choices("abcdefghij", k=rng.randint(60, 400)))
        bench = decontaminate.index_items([(7, item)], passage=size)
        start = rng.randint(0, len(item) - size)
        quote = item[start:start + rng.choice([size - 12, size, rng.randint(size, len(item))])]
        before, after = "".join(rng.choices("uvwxy", k=30)), "".join(rng.choices("uvwxy", k=rng.randint(0, 30)))
        found = decontaminate._search([before + quote + after], bench)[0]
        assert found == ([(7, 30, 30 + len(quote), 0)] if len(quote) >= size else [])
        # One edit in 16 characters leaves every passage within its budget.
        changed = "".join("z" if k % 16 == 8 else c for k, c in enumerate(quote))
        assert bool(decontaminate._search([before + changed + after], bench)[0]) == (len(quote) >= size)


def test_documents_that_quote_a_part_of_an_item_are_dropped(spark):
    # The question and its answers are made up for the test.
    question = "Which of the two rivers that meet below the old mill carries more water in a dry summer?"
    benchmark = spark.createDataFrame([(1, question + "\nA) The northern one\nB) The southern one\nC) Both the same\nD) Neither")], "item_id bigint, text string")
    docs = documents(spark, ["Quiz night. " + question + " Answers on Monday.", "Which of the two rivers is it?", None])
    assert [r.doc_id for r in decontaminate.drop_leaking_documents(docs, benchmark).collect()] == [1, None]


def test_a_short_item_counts_only_where_it_fills_its_lines(spark):
    benchmark = spark.createDataFrame([(1, "New York City"), (2, "What is the capital of Peru?")], "item_id bigint, text string")
    docs = documents(spark, ["I flew to New York City last week.", "1\nWhat is the capital\nof Peru?\nLima", "Ask: what is the capital of Peru? Lima.", None])
    assert [r.doc_id for r in decontaminate.drop_leaking_documents(docs, benchmark).collect()] == [0, 2, None]


def test_benchmark_is_searched_one_block_at_a_time(spark, monkeypatch):
    rng = random.Random(13)
    items = [sentence(rng, 20) for _ in range(6)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = documents(spark, [items[0] + " " + items[5], sentence(rng, 30), None, "", items[3][:90], items[2]])
    docs = docs.unionByName(docs)
    want = decontaminate.mark_leaks(docs, benchmark)
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 250)
    got = decontaminate.mark_leaks(docs, benchmark)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()  # no index is left in the plan


def test_strict_formats_match_plain_expressions():
    rng = random.Random(10)
    parts = ["1", "255", "256.1", ".", "@", "a", "b.c", "-", " ", "+", "(", "x@y.z", "é", "4111 1111 1111 1111", "+1 (222) 333-4444"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        found = list(privacy._strict(text))
        assert [text[a:b] for k, a, b in found if k == "email"] == [
            m[0] for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [text[a:b] for k, a, b in found if k == "ip"] == [
            m[0] for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_redaction_hides_personal_data_and_secrets(spark):
    key = "3f9a0c77d1b24e6f8a90bb12cd34ef56"  # made up for the test
    texts = ["Write to ann.lee@mail.example.com, please.", "Nothing to hide in 2024.", None] + [f'Set token = "{key}" here.'] * 30
    rows = {r.doc_id: r.text for r in privacy.redact_documents(documents(spark, texts)).collect()}
    assert rows[0] == "Write to [EMAIL], please." and rows[1] == texts[1] and rows[2] is None and key not in rows[3]


def test_rare_keys_are_redacted_beside_frequent_numbers(spark):
    # The keys and numbers are made up for the test.
    rng = random.Random(12)
    numbers = [" ".join(f"No {rng.randint(10 ** 15, 10 ** 16 - 1)}," for _ in range(2000)) for _ in range(20)]
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ", k=11)) + str(rng.randint(10000, 99999)) for _ in range(4)]
    docs = documents(spark, numbers + [f"access_key = {k} for the test" for k in keys] + [f"It began with {keys[0]} alone."] + [None])
    text = " ".join(r.text or "" for r in privacy.redact_documents(docs).collect())
    assert text.count("[SECRET]") == 5 and not any(k in text for k in keys)


def test_time_for_personal_data_follows_the_length_of_a_text():
    """Made-up numbers that look like cards."""
    def seconds(numbers):
        text = " ".join(f"Number {i % 9000 + 1000} 2222 3333 4444 was paid." for i in range(numbers))
        start = time.process_time()
        assert len(list(privacy._loose(text, list(privacy._strict(text))))) > numbers / 2
        return time.process_time() - start

    seconds(100)
    assert min(seconds(16_000) for _ in range(2)) < 8 * min(seconds(4_000) for _ in range(3))


def test_languages_of_held_out_texts(spark, data_root):
    rows = language.document_languages(spark, f"{data_root}/sf0.01").collect()
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in rows if r.held_out and known[r.doc_id]]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.97 * len(held) > 100
    empty = language.train_model(spark.createDataFrame([], SCHEMA))
    assert spark.range(1).select(language.identify(F.lit("text"), empty).alias("x")).first().x.lang == "und"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, data_root, name, stage):
    docs = odd_documents(spark)
    result = stage(spark, docs, f"{data_root}/sf0.001")
    assert result.columns[:len(docs.columns)] == docs.columns or set(docs.columns) - {"mix"} <= set(result.columns)
    assert result.count() > 0
    assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_operators_take_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    for run in (repeats.remove_repeats, simhash.near_duplicates, quality.judge_documents, mixing.mix_documents):
        assert run(docs).count() == docs.count()
        assert run(docs.limit(0)).count() == 0
