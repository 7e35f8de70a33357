"""Exact deduplication by deterministic block naming.

Texts are compared without white space.  Each is cut into blocks of fixed size,
and the distinct blocks are sorted into integer names.  Then adjacent names are
paired and the distinct pairs named, round after round, until every document
has a single name.  Two documents get the same name exactly if their texts are
equal: names come from comparing the blocks themselves.  Hashes only find a
block's name again, and blocks that share a hash are looked up by content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import keep_rows, stored, text_key

BLOCK_BYTES = 16_384
#: Stands beside the last name of an odd sequence; no name has this value.
NO_NAME = -(1 << 63)


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """doc_id, text, squeezed (the text without white space) and its blocks."""
    squeezed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("squeezed", F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").cast("binary"))
    last = F.greatest(F.ceil(F.octet_length("squeezed") / block_bytes), F.lit(1)) - 1
    cut = F.transform(
        F.sequence(F.lit(0).cast("long"), last.cast("long")),
        lambda i: F.substring(F.col("squeezed"), (i * block_bytes + 1).cast("int"), F.lit(block_bytes)),
    )
    return squeezed.withColumn("blocks", cut)


def _name_blocks(docs: DataFrame, block_bytes: int, digest) -> tuple[DataFrame, DataFrame]:
    """Rows with the names of their blocks in order, and the rows themselves."""
    cut = _blocks(docs, block_bytes)
    rows = stored(
        cut.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            text_key(F.col("text")).alias("text_key"),
            F.sha2("squeezed", 256).alias("text_sha256"),
            F.size("blocks").alias("n_blocks"),
            F.transform("blocks", lambda block: digest(block)).alias("digests"),
        ),
        "dedup-rows",
    )
    blocks = cut.select(F.explode("blocks").alias("block")).select(digest(F.col("block")).alias("digest"), "block")
    # Copies of a block collapse before the shuffle; names are written once, so they never change.
    names = stored(_sorted_names(blocks.groupBy("digest", "block").agg(F.count("*").alias("n")), "block").drop("block", "n"), "block-names")
    places = rows.select("row", "n_blocks", F.posexplode("digests").alias("place", "digest"))
    shared = stored(names.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    named = places.join(names, "digest").select("row", "n_blocks", "place", "name")
    if shared.isEmpty():
        return named, rows

    # Different blocks with one hash: name them by content, apart from all others.
    alike = blocks.join(shared, "digest", "left_semi").distinct()
    contents = stored(_sorted_names(alike, "block").withColumn("name", -1 - F.col("name")), "shared-digest-names")
    texts = cut.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode("blocks").alias("place", "block")).distinct()
    by_content = (
        rows.join(texts.withColumnRenamed("doc_id", "id"), (F.col("id").eqNullSafe(rows["doc_id"])) & (texts["text_key"] == rows["text_key"]))
        .join(contents, "block")
        .select("row", "n_blocks", "place", "name")
    )
    apart = places.join(shared, "digest", "left_anti").join(names, "digest").select("row", "n_blocks", "place", "name")
    return apart.unionByName(by_content), rows


def _sorted_names(values: DataFrame, *columns: str) -> DataFrame:
    return values.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def name_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES, digest=F.xxhash64) -> DataFrame:
    """One row per input row with its identity: (n_blocks, name)."""
    named, rows = _name_blocks(docs, block_bytes, digest)
    most = rows.agg(F.max("n_blocks")).first()[0] or 1
    single = named.where("n_blocks = 1").select("row", "name")
    if most > 1:
        longer = stored(named.where("n_blocks > 1").select("row", "place", "name"), "names")
        while most > 1:
            side = F.col("place") % 2
            pairs = longer.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
                F.max(F.when(side == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(NO_NAME)).alias("right"),
            )
            pairs = stored(pairs, "name-pairs")
            names = stored(_sorted_names(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
            longer = pairs.join(names, ["left", "right"]).select("row", "place", "name")
            most = -(-most // 2)
        single = single.unionByName(longer.select("row", "name"))
    return rows.drop("digests").join(single, "row")


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, digest=F.xxhash64) -> DataFrame:
    """Every row with its group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Of a group the row with the longest original text stays, then the smallest
    doc_id; of fully repeated rows one stays.  A null text counts as empty, and
    a null doc_id only stays if its group has no other.
    """
    named = stored(name_documents(docs, block_bytes, digest), "named-documents")
    order: Column = F.struct("n_chars", -F.col("doc_id"), -F.col("row"))
    groups = named.groupBy("n_blocks", "name").agg(
        F.max_by(F.struct("row", "doc_id"), order).alias("first"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    found = stored(find_copies(docs), "copies")
    kept = found.groupBy("doc_id", "text_key").agg(F.bool_or("kept").alias("stays"), (F.count("*") > 1).alias("repeated"))
    return keep_rows(docs, kept.where("stays"))
