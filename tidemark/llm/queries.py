"""Corpus reports over a folder of tables: each runs one operator on a whole table.

The operators return texts, ids and spans; the reports reduce them to counts
and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_documents
from tidemark.llm.centroids import cluster_vectors
from tidemark.llm.corpus import read_table
from tidemark.llm.exact_dedup import find_copies
from tidemark.llm.filter_audit import audit_filters
from tidemark.llm.grouped_packing import pack_tightly
from tidemark.llm.near_duplicates import find_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.quality import judge_quality
from tidemark.llm.repeated_passages import remove_repeats
from tidemark.llm.sketch import edit_report
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.url_filter import filter_urls

#: Sites that are always allowed or blocked, as (verdict, host/path).
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: pattern finds by kind, their digest, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in earlier ones, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its site, and whether to keep it."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return edit_report(read_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    found = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal without white space, and which one stays."""
    return find_copies(read_table(spark, tables_dir, "documents")).drop("text_key")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens as written to token files and read back from them."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL by site rules and vocabulary."""
    return filter_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every whole vector, its distance to the centroid, and how tight the clusters are."""
    members, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    about = centroids.select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes at each step of every order, by source."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def tight_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in the fewest sequences that hold them whole."""
    pieces = pack_tightly(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
