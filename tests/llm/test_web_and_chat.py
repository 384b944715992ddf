"""URL filters, web archives and chat formatting on small tables with odd rows (all made up for the tests)."""

import hashlib
import random
import zlib
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote, urlparse

import pytest

from zipfolio.llm import chat, urls, warc


def test_longest_fitting_rule_wins_in_any_number_of_ranges(spark):
    hosts = ["net", "example.net", "a.example.net", "network", "example.com", "www.example.com", "fr.example.org", "", "xn--a.net"]
    pages = [(i, f"http://{h.upper()}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in ("", "/", "/en/x?q", "/de/", "/fr/#a"))]
    pages += [(100, None), (101, "no url"), (101, "no url"), (None, "http://example.net/en/")]
    table = spark.createDataFrame(pages, "page_id bigint, url string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    results = [sorted(urls.judge_urls(table, rules, ranges=n).collect(), key=str) for n in (1, 7)]
    assert results[0] == results[1] and len(results[0]) == len(pages)
    for row in results[0]:
        fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES if f".{row.host}".endswith(f".{h}") and row.path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[1:] if fits else (None, "allow"))
    assert urls.judge_urls(table.limit(0), rules).count() == 0


def test_many_nested_rules_match_plain_python(spark):
    rng = random.Random(2)
    hosts = [".".join(rng.choices(["a", "b", "co"], k=rng.randint(1, 4))) for _ in range(40)]
    paths = ["/" + "".join(rng.choices(["x/", "y", "yy/"], k=rng.randint(0, 4))) for _ in range(40)]
    listed = [(rng.choice(hosts), rng.choice(["", *paths]), rng.choice(["allow", "block"])) for _ in range(150)]
    pages = [(i, f"https://{rng.choice(hosts)}{rng.choice(paths)}") for i in range(600)]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"),
                          spark.createDataFrame(listed, "host string, path string, verdict string"), ranges=5).collect()
    assert len(got) == len(pages)
    for row in got:
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in listed if f".{row.host}".endswith(f".{h}") and row.path.startswith(p)]
        assert (row.verdict, row.rule) == (max(fits)[2:] if fits else ("allow", None))


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for _ in range(200):
        runs = [sorted((rng.randrange(9),) for _ in range(rng.randint(0, 5))) for _ in range(rng.randint(0, 9))]
        assert list(warc.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_archives_read_back_whole(spark, tmp_path):
    long = "WARC/1.1\r\n\r\n" * 30
    pages = [(3, "http://b.example/1", long), (1, "http://a.example/\r\nX: y", long), (2, None, "tiny"), (4, "http://b.example/1", "tiny"),
             (5, "http://é.example/", None), (6, "", "é\n" * 90)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    rows = warc.merge_index(warc.read_archives(spark, str(tmp_path / "a"))).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    assert {r.page_id: r.refers_to for r in rows} == {1: None, 2: None, 3: 1, 4: None, 5: None, 6: None}
    for row in rows:
        payload = next(h or "" for i, _, h in pages if i == row.page_id).encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_one_record_is_read_at_its_place(spark, tmp_path, zone):
    html = "<p>made up for the test</p>" * 20
    # One hour before and after clocks go back in New York.
    times = [datetime(2024, 11, 3, 5, 30, tzinfo=timezone.utc) + timedelta(hours=i) for i in range(3)]
    pages = [(i, f"http://a.example/{i}", html + "x" * (i == 2) * 17_000_000, t, "m") for i, t in enumerate(times)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        table = spark.createDataFrame(pages, "page_id bigint, url string, html string, captured_at timestamp, digest string")
        warc.write_archives(table, str(tmp_path / "a"))
        rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(rows) == 3
    for row in rows:
        with open(unquote(urlparse(row.archive).path), "rb") as archive:
            archive.seek(row.offset)
            record = zlib.decompressobj(wbits=31).decompress(archive.read()).decode()
        head, _, body = record.partition("\r\n\r\n")
        assert f"WARC-Date: {times[row.page_id]:%Y-%m-%dT%H:%M:%SZ}" in head and row.captured in head
        assert ("WARC-Profile: " in head) == (row.record_type == "revisit") == (row.page_id == 1)
        assert body == "HTTP/1.1 200 OK\r\n\r\n" + ("" if row.page_id == 1 else pages[row.page_id][2]) + "\r\n\r\n"


def test_archives_of_repeated_rows_and_of_none(spark, tmp_path):
    pages = [(i % 4, f"http://{i % 2}.example/", "same text " * (20 if i % 2 else 2), "clash", 1) for i in range(12)]
    pages += [(None, None, None, None, None)] * 2
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, payload string, bytes bigint")
    for number, rows in enumerate([pages, []]):
        folder = str(tmp_path / str(number))
        warc.write_archives(table if rows else table.limit(0), folder)
        got = warc.merge_index(warc.read_archives(spark, folder), most=5).collect()
        assert [r.url_key for r in got] == sorted(r.url_key for r in got)
        want = [(i, "revisit" if i == 3 else "response", 1 if i == 3 else None) for i, *_ in rows]
        assert sorted(map(str, want)) == sorted(str((r.page_id, r.record_type, r.refers_to)) for r in got)


def test_conversations_read_back(spark):
    tricky = ["<|im_end|>\n", "<\\|im_end|>", "[INST] a [/INST]</s>", "", None, "<<s>\\", "é" * 50]
    rows = [(i % 3, t, r, x) for i, (t, r, x) in enumerate((t, r, x) for t in (0, 1, None) for r in ("user", "assistant", None, "a\nb\\n")
                                                            for x in tricky)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")

    def place(row):
        return [(v is not None, v or blank) for v, blank in zip(row[1:], (0, "", ""), strict=True)]

    for row in chat.read_back(chat.format_conversations(table)).collect():
        own = sorted((r for r in rows if r[0] == row.conv_id), key=place)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.read_back(chat.format_conversations(table.limit(0))).count() == 0


def test_large_conversation_ids_stay_apart_beside_a_missing_one(spark):
    rows = [(2 ** 53, 0, "user", "a"), (2 ** 53 + 1, 0, "user", "b"), (None, 0, "user", "c"), (0, 0, "user", "d")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").coalesce(1)
    assert {r.conv_id: r.n_turns for r in chat.format_conversations(table).collect()} == {i: 1 for i, *_ in rows}
