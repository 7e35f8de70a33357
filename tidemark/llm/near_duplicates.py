"""Near-duplicate documents: a Jaccard join on word shingles.

Two documents link when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.8; linked documents form components.

1. Every text is reduced to its set's size, a 128-bit digest and ``BANDS``
   min-hash keys.  Documents with equal sets are one node from here on.
2. Every node joins the cluster of its keys' smallest nodes, so two nodes that
   share a key are always in one cluster, whatever else has that key.  At a
   similarity of exactly 0.8 the chance that a pair shares none is about 1e-8.
3. Only clusters have their shingle sets built again.  A signature tree
   (``signature_tree``) finds the links inside each cluster exactly.

A cluster beyond ``BLOCK_SHINGLES`` is split into blocks.  Each block is joined
by itself, then a few members of every block's largest group together, and then
everything outside the cluster's largest group with every block, so no link is
lost and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.corpus import keep_rows, map_chunks, stored, text_key
from tidemark.llm.shingles import mix, shingle_sets
from tidemark.llm.signature_tree import link_groups

BANDS, ROWS = 100, 8
BLOCK_SHINGLES = 2_000_000
#: Members of a block's largest group that meet those of other blocks.
DELEGATES = 50

with np.errstate(over="ignore"):
    _SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTOR = (_SEEDS[: BANDS * ROWS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFT = (_SEEDS[BANDS * ROWS :] >> np.uint64(32)).astype(np.uint32)


def band_keys(shingles: np.ndarray) -> list[int]:
    """Keys that two sets share with the eighth power of their similarity."""
    if not len(shingles):
        return []
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    hashes = np.empty((64, BANDS * ROWS), np.uint32)
    for a in range(0, len(short), 64):
        part = hashes[: len(short) - a]
        np.multiply(short[a : a + 64, None], _FACTOR, out=part)
        part += _SHIFT
        np.minimum(least, part.min(axis=0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64).tolist()


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("data"), text_key(F.col("text")).alias("text_key"))


def sketch_documents(docs: DataFrame) -> DataFrame:
    def make():
        def apply(rows):
            sets = shingle_sets([r[1] for r in rows])
            yield {
                "doc_id": [r[0] for r in rows],
                "text_key": [r[2] for r in rows],
                "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "keys": [band_keys(s) for s in sets],
            }

        return apply

    found = map_chunks(_texts(docs), make, "doc_id long, text_key long, n_shingles long, digest binary, keys array<long>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "sketches")


def _clusters(nodes: DataFrame) -> DataFrame:
    """node and cluster of nodes that share a key with others."""
    keys = nodes.select("node", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = keys.join(first, "key").where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    return connected_components(met).withColumnRenamed("component", "cluster")


def _join_sets(sets: DataFrame, *by: str) -> DataFrame:
    """Edges (a, b) from every node to its group, for each value of ``by``.

    ``known`` is a node's group so far and ``open`` whether it still needs comparing.
    """

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["open", "node"], ascending=[False, True]).drop_duplicates("node")
        shingles = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        node = frame["node"].to_numpy()
        labels = link_groups(shingles, frame["known"].to_numpy(), frame["open"].to_numpy(bool))
        least = pd.Series(node).groupby(labels).transform("min").to_numpy()
        return pd.DataFrame({"a": node, "b": least})

    # Rows that a join has dealt by cluster alone would otherwise keep all blocks of one in one task.
    dealt = sets.select(*by, "node", "known", "open", "shingles").repartition(*by)
    return dealt.groupBy(*by).applyInPandas(join, "a long, b long")


def _link(sets: DataFrame, block_shingles: int) -> DataFrame:
    """node and component of all nodes in clusters."""
    sizes = sets.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("n_blocks"))
    placed = sets.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
    fresh = placed.withColumns({"known": F.col("node"), "open": F.lit(True)})
    links = stored(_join_sets(fresh, "cluster", "block"), "block-links")
    large = sizes.where("n_blocks > 1")
    if large.isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    split = stored(placed.where("n_blocks > 1").join(links.withColumnRenamed("a", "node"), "node").withColumnRenamed("b", "known"), "split-clusters")
    counts = split.groupBy("cluster", "block", "known").count()
    main = counts.groupBy("cluster", "block").agg(F.max_by("known", F.struct("count", "known")).alias("known"))
    # The smallest hashes of a group pick its delegates without sorting the group.
    share = main.join(counts, ["cluster", "block", "known"]).withColumn("part", F.greatest(F.floor(F.col("count") / DELEGATES), F.lit(1)))
    delegates = split.join(share.drop("count"), ["cluster", "block", "known"]).where(F.pmod(F.xxhash64("node", F.lit(1)), "part") == 0)
    met = _join_sets(delegates.withColumn("open", F.lit(True)), "cluster")
    groups = stored(connected_components(links.unionByName(met)), "delegate-groups")

    joined = split.drop("known").join(groups.withColumnRenamed("component", "known"), "node")
    largest = joined.groupBy("cluster", "known").count().groupBy("cluster").agg(F.max_by("known", F.struct("count", "known")).alias("largest"))
    joined = stored(joined.join(largest, "cluster").withColumn("open", F.col("known") != F.col("largest")), "joined-clusters")
    rest = joined.where("open")
    if rest.isEmpty():
        return groups
    parts = rest.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("n_parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)
    blocks = joined.join(parts, "cluster").withColumn("open", F.lit(False)).withColumn("part", F.explode(every))
    outside = (
        rest.join(parts, "cluster")
        .withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), "n_parts"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    )
    last = _join_sets(blocks.unionByName(outside), "cluster", "block", "part")
    edges = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(last)
    return connected_components(edges)


def find_near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, text_key, n_shingles and component_id of every document.

    component_id is the smallest doc_id that links reach.  Texts without words,
    null ones included, have no shingles and are components of their own.
    Repeated rows are linked like any others; null doc_ids never name a
    component that has another doc_id.
    """
    rows = sketch_documents(docs)
    filled = rows.where("n_shingles > 0")
    nodes = stored(
        filled.groupBy("digest").agg(F.min("row").alias("node"), F.min_by(F.struct("doc_id", "text_key", "n_shingles", "keys"), "row").alias("r"))
        .select("digest", "node", "r.*"),
        "nodes",
    )
    clusters = stored(_clusters(nodes), "clusters")

    wanted = nodes.join(clusters, "node").select("node", "cluster", F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    texts = _texts(docs)
    found = texts.join(wanted, texts["doc_id"].eqNullSafe(F.col("id")) & (texts["text_key"] == F.col("key"))).select("node", "data", "cluster")

    def make():
        def apply(chunk):
            sets = shingle_sets([r[1] for r in chunk])
            yield {
                "node": [r[0] for r in chunk], "cluster": [r[2] for r in chunk],
                "n_shingles": [len(s) for s in sets], "shingles": [s.tobytes() for s in sets],
            }

        return apply

    sets = stored(map_chunks(found, make, "node long, cluster long, n_shingles long, shingles binary").dropDuplicates(["node"]), "shingle-sets")
    components = stored(_link(sets, block_shingles), "components")

    named = nodes.select("digest", "node").join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    placed = stored(
        filled.join(named, "digest").select("row", "doc_id", "text_key", "n_shingles", "component"), "placed-documents"
    )
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = rows.where("n_shingles = 0").select(
        "row", "doc_id", "text_key", "n_shingles", F.lit(None).cast("long").alias("component"), F.col("doc_id").alias("component_id")
    )
    return placed.join(least, "component").select(*alone.columns).unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest doc_id; all documents without words stay."""
    found = stored(find_near_duplicates(docs), "near-duplicates")
    linked = found.where("n_shingles > 0").groupBy("component").agg(
        F.min_by(F.struct("doc_id", "text_key"), F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "row")).alias("first")
    )
    kept = linked.select("first.*").unionByName(found.where("n_shingles = 0").select("doc_id", "text_key"))
    times = found.groupBy("doc_id", "text_key").agg((F.count("*") > 1).alias("repeated"))
    same = kept["doc_id"].eqNullSafe(times["doc_id"]) & (kept["text_key"] == times["text_key"])
    return keep_rows(docs, times.join(kept, same, "left_semi"))
