"""Allow and block rules for URLs, applied by one sorted sweep.

A rule names a host, which also stands for its subdomains, and the start of a
path. With the labels of a host reversed, a rule's host is the start of the key of
every URL it may fit, so it covers an interval of the sorted keys. URLs and rules
are sorted together and swept once, with a stack of the nested rules that cover
the current key; of those whose path fits too, the longest wins.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys sampled for each slice to place the cuts between slices, and the fewest slices.
KEYS_A_SLICE, LEAST_SLICES = 30, 64


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels of a host from the last to the first, each ended by a dot; empty for no host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


class _Active(NamedTuple):
    """Rules of one host that cover the current key: by path, and the path lengths to try."""

    key: str
    rules: dict[str, tuple[str, str]]
    lengths: list[int]


def _longest(active: list[_Active], path: str) -> tuple[str | None, str | None]:
    """(rule, verdict) of the longest rule whose path fits; among equal ones the more specific host."""
    best = None
    for level in active:
        for length in level.lengths:
            if length <= len(path) and (found := level.rules.get(path[:length])) and (
                    best is None or len(found[0]) >= len(best[0])):
                best = found
    return best or (None, None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (slice, key, rules first): push rules, pop those passed, and judge each URL."""
    active: list[_Active] = []
    current = None
    for batch in batches:
        judged = []
        columns = (batch[k].to_pylist() for k in ("slice", "sort_key", "page_id", "host", "path", "verdict"))
        for part, key, page, host, path, verdict in zip(*columns, strict=True):
            if part != current:
                active, current = [], part
            while active and not key.startswith(active[-1].key):
                active.pop()
            if verdict is None:
                judged.append((page, host, path, *_longest(active, path)))
                continue
            if not active or active[-1].key != key:
                active.append(_Active(key, {}, []))
            top = active[-1]
            if len(path) not in top.lengths:
                top.lengths.append(len(path))
            if path not in top.rules or verdict == "block":
                top.rules[path] = (host + path, verdict)
        if judged:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, type=t) for x, t in zip(zip(*judged, strict=True), _TYPES, strict=True)],
                names=["page_id", "host", "path", "rule", "verdict"])


_TYPES = (pa.int64(), *[pa.string()] * 4)


def rules_table(spark, rules: list[Rule]) -> DataFrame:
    """A DataFrame (verdict, host, path) of a short list of rules."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, pages_a_slice: int = 500_000, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``rules`` has verdict (allow or block), host and path. The longest fitting
    rule, host and path together, decides; of equal rules block does. URLs that no
    rule fits get ``default`` and a null rule. The sorted keys are cut into slices of
    about ``pages_a_slice`` at keys sampled from the pages, one task each, and a rule
    goes to every slice its interval meets. Pages of one host are spread by a hash of their id, so that a
    host with very many pages fills several slices.
    """
    url = F.col("url")
    keyed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path")).withColumn(
        "sort_key", F.concat(host_key(F.col("host")), F.lit("\x00"), F.hex(F.xxhash64("page_id", "path"))))
    total = keyed.count()
    slices = max(LEAST_SLICES, -(-total // pages_a_slice))
    drawn = keyed.select("sort_key").sample(min(1.0, KEYS_A_SLICE * slices / max(total, 1)), seed=1)
    keys = sorted(r[0] for r in drawn.limit(4 * KEYS_A_SLICE * slices).collect())
    cuts = sorted({keys[len(keys) * k // slices] for k in range(1, slices)}) if keys else []

    @F.arrow_udf("int")
    def slice_of(batch: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, k) for k in batch.to_pylist()], type=pa.int32())

    urls = keyed.select(slice_of("sort_key").alias("slice"), "sort_key", "page_id", "host", "path",
                        F.lit(None).cast("string").alias("verdict"))
    lines = rules.select(F.lower("host").alias("host"), "path", "verdict").withColumn("sort_key", host_key(F.col("host")))
    spread = lines.withColumn("slice", F.explode(F.sequence(
        slice_of("sort_key"), slice_of(F.concat("sort_key", F.lit("\U0010FFFF"))))))
    both = urls.unionByName(spread, allowMissingColumns=True)
    swept = (
        both.repartitionById(slices, F.col("slice")).sortWithinPartitions("slice", "sort_key", F.col("verdict").isNull())
        .mapInArrow(_sweep, "page_id long, host string, path string, rule string, verdict string")
    )
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
