"""URL filters: nested allow and block rules found by a sort-merge range join.

A host is turned round (``www.example.com`` becomes ``com.example.www.``), so a host and all its subdomains are
one interval of keys that starts with the host's own key.  Pages and rules are dealt by ranges of keys; a
rule goes to each range that its interval touches.  Each task reads its range in key order and keeps the rules
whose interval is open on a stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import read_table

# (host, path, verdict): a rule holds for its host and all subdomains, for paths that start with its path.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DEFAULT_VERDICT = "allow"
# About how many keys are sampled to place the range borders.  Borders only spread the work; results do not depend on them.
BORDER_SAMPLE = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _HostRules:
    """The rules of one host on the stack, found by path: one look for each length that its paths have."""

    def __init__(self, key: str):
        self.key, self.by_path, self.lengths = key, {}, []

    def add(self, path: str, rule: str, verdict: str) -> None:
        if len(path) not in self.lengths:
            self.lengths = sorted([*self.lengths, len(path)], reverse=True)
        self.by_path[path] = max(self.by_path.get(path, (verdict, rule)), (verdict, rule))

    def longest(self, path: str) -> tuple[int, int, str, str] | None:
        for n in self.lengths:
            if n <= len(path) and path[:n] in self.by_path:
                verdict, rule = self.by_path[path[:n]]
                return len(rule), len(self.key), verdict, rule
        return None


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge pages in key order; rules come before the pages of their interval."""
    range_id, active = None, []
    for batch in batches:
        pages, rules, verdicts = [], [], []
        events = zip(*[batch[c].to_pylist() for c in ("part", "key", "is_page", "path", "rule", "verdict")], strict=True)
        for i, (part, key, is_page, path, rule, verdict) in enumerate(events):
            if part != range_id:
                range_id, active = part, []
            while active and not key.startswith(active[-1].key):
                active.pop()
            if not is_page:
                if not active or active[-1].key != key:
                    active.append(_HostRules(key))
                active[-1].add(path, rule, verdict)
                continue
            fits = [found for host in active if (found := host.longest(path))]
            *_, verdict, rule = max(fits) if fits else (default, None)
            pages.append(i)
            rules.append(rule)
            verdicts.append(verdict)
        judged = batch.take(pa.array(pages, pa.int64()))
        yield pa.RecordBatch.from_arrays([*[judged[c] for c in ("page_id", "host", "path")], pa.array(rules, pa.string()),
                                          pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT, ranges: int | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict.  The longest rule that fits wins, then the one with the longer host;
    of equal rules with different verdicts, block wins.  Without a fitting rule, rule is null and the
    verdict is the default.  A null url has an empty host and path.
    """
    n = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The hash behind the host's key keeps one very frequent host from being a single, unsplittable key.
    keyed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         F.xxhash64("page_id", "url").alias("draw"))
    keyed = keyed.withColumn("key", host_key(F.col("host"))).withColumn("place", F.concat("key", F.lit("\0"), F.hex("draw")))
    # The choice must not depend on the order of ``draw``, or it would miss most of a frequent host's places.
    chosen = F.pmod(F.xxhash64("draw", F.lit("border")), F.lit(max(pages.count(), 1))) < BORDER_SAMPLE
    sample = sorted(r[0] for r in keyed.where(chosen).select("place").collect())
    borders = np.array([sample[len(sample) * k // n] for k in range(1, n)] if sample else [], dtype=object)

    @F.arrow_udf("int")
    def range_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, np.array(places.to_pylist(), dtype=object), side="right"), pa.int32())

    dealt = keyed.withColumn("part", range_of("place"))
    starts = rules.select("path", F.concat("host", "path").alias("rule"), "verdict", host_key(F.lower("host")).alias("key"))
    # Keys below a host start with "host." and so sort before "host/".
    last = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    spread = starts.withColumn("part", F.explode(F.sequence(range_of("key"), range_of(last))))
    events = dealt.withColumn("is_page", F.lit(True)).unionByName(spread.withColumn("is_page", F.lit(False)), True)
    return (events.repartitionById(n, "part").sortWithinPartitions("part", "key", "is_page")
            .select("part", "key", "is_page", F.col("page_id").cast("long"), "host", "path", "rule", "verdict")
            .mapInArrow(lambda batches: _sweep(batches, default),
                        "page_id bigint, host string, path string, rule string, verdict string"))


def page_verdicts(spark: SparkSession, tables_dir: str, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"),
                      spark.createDataFrame(rules, "host string, path string, verdict string"))
