"""Groups of near copies by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; bit ``i`` is set if it is set in more than half of the hashes of its
word shingles. Documents whose fingerprints differ in few bits are linked, and linked documents form groups.

Only distinct fingerprints are searched, so thousands of exact copies cost as much as one. They are dealt
into shards such that any two within the radius share one: with ``radius + 1`` blocks of bits, two
fingerprints that differ in ``radius`` bits agree in at least one whole block. Each shard has its own
BK-tree, in which a node's children are keyed by their Hamming distance to it, and a search follows only
edges whose distance is within the radius of its own. A tree lives in the task that holds the shard: all
trees together grow with the corpus, so they are never broadcast. A shard above ``tree_size`` is dealt out
once more by blocks of its other bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators.broadcast import broadcast_if_small
from ridescope.storage import materialize

SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased words of ``text``, as a signed 64-bit integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:max(1, len(words) - shingle_words + 1)]
    ends = ends[min(len(words), shingle_words) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], dtype=">u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at:at + (1 << 16)]
        set_bits += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


class BKTree:
    """Unsigned fingerprints by Hamming distance. A node is ``(fingerprint, children by distance)``."""

    def __init__(self, radius: int):
        self.radius, self.root = radius, None

    def add(self, new: int) -> list[int]:
        """Insert ``new`` and return the earlier fingerprints within the radius."""
        near, radius = [], self.radius
        if self.root is None:
            self.root = (new, {})
            return near
        parent, pending = self.root, [self.root]
        while pending:
            value, children = pending.pop()
            distance = (value ^ new).bit_count()
            if distance <= radius:
                near.append(value)
            if children:
                pending += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        while True:
            distance = (parent[0] ^ new).bit_count()
            child = parent[1].get(distance)
            if child is None:
                parent[1][distance] = (new, {})
                return near
            parent = child


def shard_links(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a shard which a chain of near ones connects.

    A link that would only close a circle is left out, so there are fewer links than fingerprints.
    """
    tree, root, links = BKTree(radius), {}, []

    def top(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for new in fingerprints:
        root[new] = new
        for other in tree.add(new):
            a, b = top(new), top(other)
            if a != b:
                root[a] = b
                links.append((new, other))
    return links


def _blocks(width: int, n: int) -> list[tuple[int, int]]:
    """``n`` nearly equal ranges of ``width`` bits, as (shift, size)."""
    edges = [width * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _block_value(bits, shift: int, size: int):
    return F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << size) - 1))


def _without_block(bits, shift: int, size: int):
    """The other bits, moved together."""
    low = _block_value(bits, 0, shift)
    if shift + size == 64:
        return low
    return F.shiftleft(F.shiftrightunsigned(bits, shift + size), shift).bitwiseOR(low)


def find_links(fingerprints: DataFrame, radius: int = 3, tree_size: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    value, blocks = F.col("fingerprint"), _blocks(64, radius + 1)
    # A shard's number is its block's value, with the number of the block in front.
    parts = [F.struct(F.lit(i).alias("block"), _block_value(value, *b).alias("part")) for i, b in enumerate(blocks)]
    dealt = fingerprints.select(value, F.explode(F.array(*parts)).alias("shard"))
    dealt = dealt.select("fingerprint", "shard.*")
    # At most one row for each value of a block, however many fingerprints there are.
    large = materialize(dealt.groupBy("block", "part").count().where(F.col("count") > tree_size).drop("count")
                        .withColumn("large", F.lit(True)), "large-shards")
    # The other bits of a large shard, cut into blocks again; the shard's own block is skipped.
    others = [F.array(*[F.struct(F.lit(j).alias("sub"), _block_value(_without_block(value, *block), *b).alias("rest"))
                        for j, b in enumerate(_blocks(64 - block[1], radius + 1))]) for block in blocks]
    whole = F.array(F.struct(F.lit(-1).alias("sub"), F.lit(0).cast("long").alias("rest")))
    shards = (dealt.join(broadcast_if_small(large), ["block", "part"], "left")
              .select("fingerprint", "block", "part", F.explode(
                  F.when(F.col("large"), F.element_at(F.array(*others), F.col("block") + 1)).otherwise(whole)).alias("cut"))
              .select("fingerprint", F.xxhash64("block", "part", "cut").alias("shard")))

    def search(batches):
        left_shard, left_values = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            shard, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
            values, shard = values.tolist(), shard[cuts[:-1]].tolist()
            links = []
            for name, a, b in zip(shard, cuts, cuts[1:]):
                if name == left_shard:
                    left_values += values[a:b]
                    continue
                if len(left_values) > 1:
                    links += shard_links(left_values, radius)
                left_shard, left_values = name, values[a:b]
            if links:
                yield link_batch(links)
        if len(left_values) > 1:
            yield link_batch(shard_links(left_values, radius))

    def link_batch(links):
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_pydict({"a": ends[:, 0], "b": ends[:, 1]})

    return (shards.select("shard", "fingerprint").repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, "a long, b long"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    Every round joins each node's neighbours to the smallest of them, first the larger neighbours and then
    the others, until all nodes hang directly on their root. Paths shorten by half or more in each round.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        large = (both.join(smallest, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        large = materialize(large, "links")
        low = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        after = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        after = materialize(after, "links")
        # Done when every node has one link and no root hangs on another node.
        if after.groupBy("a").count().where("count > 1").isEmpty() and after.join(
                after.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document: ``id_col``, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest id in the document's group. Texts that are null, empty or without words
    have fingerprint 0 and are linked like any other. Repeated rows are in one group. A null id never names
    a group unless all its documents have none. Other columns are ignored.
    """
    id_type = docs.select(id_col).schema[0].dataType

    def fingerprints(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64())], names=["id", "fingerprint"])

    marked = materialize(docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        fingerprints, f"id {id_type.simpleString()}, fingerprint long"), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected(find_links(distinct, radius))
    rooted = materialize(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "rooted-fingerprints")
    first = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "first-documents")
    groups = materialize(rooted.join(first, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document: fingerprints of 3-word shingles within 3 bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the group's smallest
    ``doc_id``.
    """
    groups = near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
