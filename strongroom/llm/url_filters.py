"""Judges URLs by host and path rules with a sort-merge range join.

A host with its labels reversed (`com.example.www.`) sorts directly behind its parent
domains, so a rule for a domain covers one interval of the sorted hosts. URLs and rules
are dealt out by ranges of that key; each range is swept once in order with a stack of the
domains that are open at that point, outermost first.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the URLs from which range bounds are estimated; it does not affect results.
BOUNDS_SHARE = 0.01


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without `://`."""
    rest = F.coalesce(F.substring_index(url, "://", 1), F.lit(""))
    after = F.when(url.contains("://"), F.substring(url, F.length(rest) + 4, F.length(url))).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """The host's labels from the top domain down, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _bounds(urls: DataFrame) -> list[tuple[str, int]]:
    """Where the ranges of (key, tie) begin, about one for each shuffle partition."""
    n = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = urls.select("key", "tie").sample(BOUNDS_SHARE, seed=1).repartitionByRange(n, "key", "tie")
    starts = sample.groupBy(F.spark_partition_id()).agg(F.min(F.struct("key", "tie")).alias("start"))
    return sorted({(r.start.key, r.start.tie) for r in starts.collect()})[1:]


def _sweep(default: str):
    """Judge the sorted rows of a partition; a range's rules stand before the URLs they cover."""

    def judge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, stack = None, []
        for frame in frames:
            rows = []
            for slot, key, is_url, row_id, host, path, verdict in frame.itertuples(index=False, name=None):
                if slot != current:
                    current, stack = slot, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}))
                    stack[-1][2][path] = min(verdict, stack[-1][2].get(path, verdict))
                    continue
                best = None
                for _, rule_host, paths in stack:
                    for length in {len(p) for p in paths}:
                        if len(path) >= length and (v := paths.get(path[:length])) is not None:
                            best = max(best or (0,), (len(rule_host) + length, len(rule_host), rule_host + path[:length], v))
                rows.append((row_id, host, path, *(best[2:] if best else (None, default))))
            if rows:
                yield pd.DataFrame(rows, columns=["id", "host", "path", "rule", "verdict"])

    return judge


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """The longest fitting rule and its verdict for every URL.

    `rules` has `host`, `path` and `verdict` (strings). A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule (host and
    path together) wins, then the one with the longer host; of two verdicts for the same
    rule, `allow` wins. Rules with a NULL are ignored. Returns the id, `host`, `path`,
    `rule` (host and path, or NULL) and `verdict` (`default` without a rule).

    NULL URLs and those without `://` have an empty host and path. Repeated rows are judged
    alike, however many share a host: ranges are cut between rows of the same host too.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    urls = urls.select("*", host_key(F.col("host")).alias("key"), F.xxhash64("id", "path").alias("tie"))
    bounds = _bounds(urls)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, x) for x in zip(keys, ties)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_under(keys: pd.Series) -> pd.Series:
        """Every range that may hold hosts that begin with the key."""
        starts = [k for k, _ in bounds]
        return pd.Series([list(range(bisect_right(bounds, (k, -1 << 63)), bisect_right(starts, k + "\U0010FFFF") + 1)) for k in keys])

    known = rules.select(F.lower("host").alias("host"), "path", "verdict").dropna().select("*", host_key(F.col("host")).alias("key"))
    id_type = pages.schema[id_col].dataType
    both = (urls.select(range_of("key", "tie").alias("slot"), "key", F.lit(True).alias("is_url"), "id", "host", "path", F.lit(None).cast("string").alias("verdict"))
            .unionByName(known.select(F.explode(ranges_under("key")).alias("slot"), "key", F.lit(False).alias("is_url"),
                                      F.lit(None).cast(id_type).alias("id"), "host", "path", "verdict")))
    judged = (both.repartition("slot").sortWithinPartitions("slot", "key", "is_url")
              .mapInPandas(_sweep(default), f"id {id_type.simpleString()}, host string, path string, rule string, verdict string"))
    return judged.withColumnRenamed("id", id_col)
