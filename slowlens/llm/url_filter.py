"""URL rules: which listed host and path a URL falls under.

A blocked Bloom filter of all rules, small enough for every task, lets URLs
through that no rule can fit. Only the others are joined with the rules, which
also removes what the filter let pass by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowlens.llm.common import mix64, seeds
from slowlens.session import cut_lineage

#: A block is eight 64-bit words, one cache line; a key sets one bit in each.
BLOCK_WORDS = 8
#: Keys of one block, about: 32 bits each, of which few in a million others pass.
BLOCK_KEYS = 16
#: Blocks at most (16 MB). Longer lists let more URLs through to the join, with the same result.
MAX_BLOCKS = 1 << 18
#: Rules at most that are sent to every task for the exact join, where a rule may fit most URLs.
BROADCAST_RULES = 100_000
_WORD = seeds(BLOCK_WORDS, start=3000)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class BlockedBloom:
    """A Bloom filter in which all bits of a key lie in one block."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def places(keys: list[str], blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """Each key's block, and the bits it sets in the block's words."""
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys))
        block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        # The upper six bits of eight further hashes choose a bit in each word.
        return block.astype(np.int64), np.uint64(1) << (mix64(hashes[:, None] ^ _WORD) >> np.uint64(58))

    def may_hold(self, keys: list[str]) -> np.ndarray:
        if not keys:
            return np.zeros(0, bool)
        block, bits = self.places(keys, len(self.blocks))
        return ((self.blocks[block] & bits) == bits).all(axis=1)


def fit_filter(keys: DataFrame, count: int) -> BlockedBloom:
    """A filter of ``count`` blocks for the column ``key``; tasks set bits, and blocks are joined by OR."""
    words = [f"w{i}" for i in range(BLOCK_WORDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = BlockedBloom.places(batch.column(0).to_pylist(), count)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (block, *bits.view(np.int64).T.copy())], ["block", *words])

    set_bits = keys.select("key").mapInArrow(run, ", ".join(f"{c} long" for c in ["block", *words]))
    found = set_bits.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]).toArrow()
    blocks = np.zeros((count, BLOCK_WORDS), np.uint64)
    blocks[found["block"].to_numpy()] = np.column_stack([found[w].to_numpy() for w in words]).view(np.uint64)
    return BlockedBloom(blocks)


def _forms(host: str, path: str, hosts: set[int], paths: list[int]) -> Iterator[str]:
    """Every rule that would fit a URL, out of those as long as a listed one: a host above it and the start of its path."""
    at = max(0, len(host) - max(hosts, default=0))
    at = 0 if at == 0 else host.find(".", at - 1) + 1 or len(host) + 1
    while at <= len(host):
        if len(host) - at in hosts:
            yield from (host[at:] + path[:length] for length in paths if length <= len(path))
        at = host.find(".", at) + 1 or len(host) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Find the rule each URL falls under, and its verdict.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored, and repeated rows stay. ``rules`` has ``host``,
    ``path`` (starting with ``/``) and ``verdict``. A rule fits its host and all hosts below it, where the URL's path
    starts with the rule's. The longest one wins (of equals, that of the longer host); of rules listed twice, the verdict that sorts last. Where none fits,
    ``rule`` is null and the verdict is ``default``. A null URL or one without ``://`` has an empty host and path.
    """
    rules = rules.select("host", "path", F.concat("host", "path").alias("key"), "verdict").dropna()
    listed = cut_lineage(rules.groupBy("key").agg(F.max("verdict").alias("verdict")), "url-rules")
    size = listed.count()
    # Distinct lengths of hosts and paths: no more than the longest rule has characters.
    lengths = rules.agg(F.collect_set(F.length("host")), F.collect_set(F.length("path"))).first()
    hosts, paths = set(lengths[0]), sorted(lengths[1])
    shared = pages.sparkSession.sparkContext.broadcast(fit_filter(listed, min(max_blocks, size // BLOCK_KEYS + 1)).blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = BlockedBloom(shared.value)
        for batch in batches:
            urls = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            forms = [list(_forms(host, path, hosts, paths)) for host, path in urls]
            ends = np.cumsum([0, *map(len, forms)])
            keys = [key for some in forms for key in some]
            passed = bloom.may_hold(keys)
            possible = [[keys[i] for i in np.flatnonzero(passed[a:b]) + a] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(possible, pa.list_(pa.string()))], [*batch.schema.names, "possible"])

    urls = pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = cut_lineage(urls.mapInArrow(run, "page_id long, host string, path string, possible array<string>"), "urls")
    maybe = urls.where(F.size("possible") > 0).drop("possible")
    specific = F.struct(F.length("key"), F.length(F.substring_index("key", "/", 1)))
    found = (urls.select("host", "path", F.explode("possible").alias("key")).distinct()
             .join(F.broadcast(listed) if size <= BROADCAST_RULES else listed, "key").groupBy("host", "path")
             .agg(F.max_by(F.struct(F.col("key").alias("rule"), "verdict"), specific).alias("best")))
    judged = maybe.join(found, ["host", "path"], "left").select("page_id", "host", "path", "best.*")
    free = urls.where(F.size("possible") == 0).select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                                                      F.lit(None).cast("string").alias("verdict"))
    return judged.unionByName(free).withColumn("verdict", F.coalesce("verdict", F.lit(default)))
