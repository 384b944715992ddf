"""Web archives: captures written as WARC records, and the index of all archives in one global order.

A payload of some size is stored once; later captures with the same payload are revisit records.  Each record is
a gzip member of its own, so one record can be read at its place in the index.  Records are by URL key and time within each archive, so every archive yields a sorted run of index rows.  The runs are
dealt by ranges of the key, and each task merges its runs with a loser tree.  Archives are written and read
through Spark, on whatever storage the session's checkpoint folder uses.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from zipfolio.llm.texts import materialise, read_table
from zipfolio.llm.urls import host_key, host_of
from zipfolio.sources.store import shared_work_dir

# Smaller payloads are always stored: a revisit record would not save space.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 16_000_000
# Packed bytes unpacked at once, and index rows that a task merges.
CHUNK = 16_384
RANGE_ROWS = 200_000
GZIP = 31  # zlib's window setting for gzip members
# Capture time of pages that carry none.
EPOCH = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\n\r\n"
INDEX = pa.schema([("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                   ("archive", pa.string()), ("offset", pa.int64())])
INDEX_DDL = ("url_key string, captured string, page_id bigint, record_type string, payload_bytes bigint, "
             "payload_digest string, refers_to bigint, archive string, offset bigint")


def url_key(url: Column) -> Column:
    """The host turned round, then the rest of the url, so that a site's captures lie together."""
    rest = F.regexp_extract(url, r"(?s)://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(host_key(host_of(url)), rest), F.lit(""))


def _record(page: Column, first: Column) -> Column:
    revisit = first.isNotNull()
    block = F.when(revisit, F.lit(HTTP_HEADER)).otherwise(F.concat(F.lit(HTTP_HEADER), page["payload"]))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n"))

    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(page["page_id"].cast("string"), F.lit("")), F.lit(">"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), first, F.lit(">"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("WARC-Target-URI", F.coalesce(page["url"], F.lit(""))), line("WARC-Date", page["captured"]),
        line("WARC-URL-Key", page["url_key"]),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), page["digest"])), line("WARC-Payload-Length", page["bytes"]),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block, F.lit("\r\n\r\n"))


def _utc(moment: Column) -> Column:
    """A moment as WARC-Date, whatever the session's time zone: seconds since 1970 are added to a time without zone."""
    since = F.make_dt_interval(secs=F.unix_seconds(moment.cast("timestamp")))
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
    return F.concat(F.translate(text, " ", "T"), F.lit("Z"))


@F.arrow_udf(BinaryType())
def _packed(records: pa.Array) -> pa.Array:
    """Each record as a gzip member without its last byte, which the text writer adds as the end of a row.

    A member ends with its unpacked length, whose highest byte is zero below 16 MB.  After a longer record
    comes an empty member, which ends with a zero too.
    """
    def pack(record: bytes) -> bytes:
        member = zlib.compress(record, wbits=GZIP)
        return (member if member[-1] == 0 else member + zlib.compress(b"", wbits=GZIP))[:-1]

    return pa.array([pack(r) for r in records.cast(pa.binary()).to_pylist()], pa.binary())


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record for every row of ``pages`` (page_id, url, html, and captured_at where known) to gzipped
    archives of about ``ARCHIVE_BYTES`` (unpacked) in ``folder``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES``, the capture with the smallest page_id holds the payload
    and the others refer to it.  A null html is an empty payload, a null url an empty one.
    """
    payload = F.coalesce("html", F.lit(""))
    when = _utc(F.col("captured_at")) if "captured_at" in pages.columns else F.lit(None)
    page = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("bytes"),
                        F.sha2(payload, 256).alias("digest"), F.coalesce(when, F.lit(EPOCH)).alias("captured"),
                        url_key(F.col("url")).alias("url_key"))
    marks = materialise(page.select("page_id", "digest", "bytes"))
    archives = int((marks.agg(F.sum("bytes")).first()[0] or 0) // ARCHIVE_BYTES) + 1
    stored = (marks.where(f"bytes >= {LEAST_SHARED_BYTES}").groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = marks.join(stored, "digest").where("page_id <> first_id").select("page_id", "digest", "first_id").distinct()
    # Payloads are shuffled once: the join finds them dealt to their archives already.
    linked = page.repartition(archives, "page_id", "digest").join(revisits, ["page_id", "digest"], "left")
    (linked.select("url_key", "captured", "page_id", _record({c: F.col(c) for c in page.columns}, F.col("first_id")).alias("value"))
     .sortWithinPartitions("url_key", "captured", "page_id")
     .select(_packed("value").cast("string").alias("value")).write.option("lineSep", "\0").text(folder))


def _members(archive: str, content: bytes) -> Iterator[tuple[int, bytes]]:
    """Place and unpacked content of each gzip member that holds a record."""
    at, packed = 0, memoryview(content)
    while at < len(packed):
        start, parts, member = at, [], zlib.decompressobj(wbits=GZIP)
        while not member.eof:
            if at >= len(packed):
                raise ValueError(f"record at byte {start} of {archive} breaks off")
            parts.append(member.decompress(packed[at:at + CHUNK]))
            at = min(at + CHUNK, len(packed))
        at -= len(member.unused_data)
        record = b"".join(parts)
        if record:
            yield start, record


def _records(archive: str, content: bytes) -> Iterator[tuple]:
    """Index rows of one archive, in its order.  Lengths and digests of stored payloads are worked out anew."""
    for at, record in _members(archive, content):
        body = record.index(b"\r\n\r\n") + 4
        head = dict(x.split(": ", 1) for x in record[:body - 4].decode().split("\r\n")[1:])
        payload = memoryview(record)[record.index(b"\r\n\r\n", body) + 4:body + int(head["Content-Length"])]
        digest, size = head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["WARC-Payload-Length"])
        refers = head.get("WARC-Refers-To")
        if refers is None and (size, digest) != (len(payload), hashlib.sha256(payload).hexdigest()):
            raise ValueError(f"damaged record at byte {at} of {archive}")
        number = [int(x[10:-1]) if x and x[10:-1] else None for x in (head["WARC-Record-ID"], refers)]
        yield (head["WARC-URL-Key"], head["WARC-Date"], number[0], head["WARC-Type"], size, digest, number[1], archive, at)


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(INDEX)], schema=INDEX)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            yield _index_batch(list(_records(path.as_py(), content.as_py())))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One index row for each record of the archives in ``folder``, archive by archive.  An offset is
    where the record's gzip member begins in its archive."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read_archives, INDEX_DDL)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Inner nodes 1 to k - 1 hold the run that lost there, node 0 the overall winner; run i enters at leaf k + i.
    After a row leaves, only the path from its run's leaf to the root is played again.
    """
    k = len(runs)
    at = [0] * k

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[b] == len(runs[b]) and (at[a] < len(runs[a]) or a < b)
        return (runs[a][at[a]], a) < (runs[b][at[b]], b)

    winners = [0] * k + list(range(k))
    tree = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], tree[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and at[best] < len(runs[best]):
        yield runs[best][at[best]]
        at[best] += 1
        node = (k + best) // 2
        while node:
            if beats(tree[node], best):
                tree[node], best = best, tree[node]
            node //= 2


def _merge_batches(batches: Iterator[pa.RecordBatch], rows_out: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Rows arrive run after run; a row below the one before it starts a new run, so any order merges rightly."""
    tables, runs, last = [], [], None
    for number, batch in enumerate(batches):
        tables.append(batch)
        keys = zip(*[batch[c].to_pylist() for c in ("url_key", "captured", "page_id")], strict=True)
        for row, (url, captured, page_id) in enumerate(keys):
            key = (url, captured, page_id is not None, page_id or 0)
            if last is None or key < last:
                runs.append([])
            runs[-1].append((*key, number, row))
            last = key
    if not tables:
        return
    whole, starts, size = pa.Table.from_batches(tables), [], 0
    for t in tables:
        starts.append(size)
        size += t.num_rows
    order = [starts[r[4]] + r[5] for r in merge_runs(runs)]
    for i in range(0, len(order), rows_out):
        yield from whole.take(pa.array(order[i:i + rows_out])).combine_chunks().to_batches()


def merge_index(index: DataFrame, most: int = RANGE_ROWS) -> DataFrame:
    """All index rows in one global order of URL key, time and page_id: partition after partition, and row after row.
    The number of ranges grows with the index, so that a task merges about ``most`` rows or fewer."""
    ranges = max(index.count() // most + 1, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return index.repartitionByRange(ranges, "url_key", "captured", "page_id").mapInArrow(_merge_batches, INDEX_DDL)


def capture_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and return their merged index."""
    folder = shared_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    merged = merge_index(materialise(read_archives(spark, folder)))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured",
                         "archive", "offset")
