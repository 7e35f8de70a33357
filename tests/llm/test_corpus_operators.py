"""Every corpus operator against a plain version, on odd rows and on none."""

import hashlib
import random
import re
import struct
from collections import Counter
from itertools import count, islice

import pytest
from odd_rows import LINE, ROWS
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import exact_dedup, near_duplicates, packing, personal_data, quality, repeated_passages, sketch, token_files
from tidemark.llm.bpe import encode_documents
from tidemark.llm.shingles import shingle_sets

TEXTS = [(i, t or "") for i, t in ROWS]


def shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def encoded(path, end=()):
    library = Tokenizer.from_file(path)
    return Counter((i, struct.pack(f"<{len(ids) + len(end)}I", *ids, *end)) for i, t in TEXTS for ids in [library.encode(t, add_special_tokens=False).ids])


def test_tokens_equal_the_library_and_decode_to_the_text(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    rows = encode_documents(docs, path).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == encoded(path)
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in rows) == Counter(TEXTS)


def test_token_files_return_what_the_library_gives(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    files = token_files.write_token_files(docs, path)
    rows = token_files.read_token_files(files).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == encoded(path, (1,))
    place = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == place
        place += r.n_tokens
    ids = [r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.doc_id for r in token_files.read_token_files(files, [9]).collect()] == [9]


def test_damaged_frame_is_noticed(tmp_path):
    path = str(tmp_path / "x.zst")
    writer = token_files.FrameWriter(path)
    writer.add(1, b"abcdefgh" * 9)
    writer.close()
    data = bytearray(open(path, "rb").read())
    data[14] ^= 1
    open(path, "wb").write(data)
    with pytest.raises(Exception):
        list(token_files.FrameReader(path).documents())


def test_packing_keeps_every_token_once(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    rows = packing.pack_documents(docs, path).collect()
    expected = encoded(path, (1,))
    assert sum(r.length for r in rows) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    unique = {i: ids for i, ids in expected if i not in (None, 6)}
    for i, ids in unique.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in pieces) == ids and {r.doc_tokens for r in pieces} == {len(ids) // 4}
    for number in {r.sequence_id for r in rows}:
        place = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        assert place <= packing.WINDOW


@pytest.mark.parametrize("options", [{}, {"block_bytes": 900}, {"block_bytes": 3000, "digest": lambda b: F.pmod(F.xxhash64(b), F.lit(9))}])
def test_exact_copies(docs, options):
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), i is None, i))
    expected = Counter(
        (i, min(v)[2], len(v), hashlib.sha256(s.encode()).hexdigest()) for s, v in groups.items() for _, _, i in v
    )
    rows = exact_dedup.find_copies(docs, **options).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 100])
def test_near_duplicates(docs, block):
    sets = [(i, shingles(t)) for i, t in TEXTS]
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                label = [label[b] if v == label[a] else v for v in label]
    least = {v: min((i for (i, _), w in zip(sets, label) if w == v and i is not None), default=None) for v in label}
    rows = near_duplicates.find_near_duplicates(docs, block).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == Counter(
        (i, len(s), least[v]) for (i, s), v in zip(sets, label)
    )


def test_near_duplicates_whose_keys_all_have_other_leaders(spark):
    """Earlier documents own every key of a linked pair and have at most two keys in common with either."""
    pick = random.Random(1)
    fresh = (f"w{i}" for i in count())
    passages = [" ".join(islice(fresh, 9)) for _ in range(40)]
    pair = [" ".join(passages), " ".join([*passages[:-2], *islice(fresh, 18)])]
    keys = lambda t: set(near_duplicates.band_keys(shingle_sets([t.encode()])[0]))
    first, second = map(keys, pair)
    texts, open_keys = [], first & second
    while open_keys:
        some = [p if pick.random() < 0.8 else " ".join(islice(fresh, 9)) for p in passages]
        own = keys(text := " ".join(some))
        if own & open_keys and max(len(own & first), len(own & second)) <= 2:
            texts.append(text)
            open_keys -= own
    rows = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts + pair)), "doc_id long, text string").coalesce(1))
    found = {r.doc_id: r.component_id for r in rows.collect()}
    assert found[len(texts)] == found[len(texts) + 1] == len(texts)


def without_repeats(texts):
    last = 1 << 62
    first = {}
    for i, t in sorted(((last if i is None else i, t.encode()) for i, t in texts)):
        for p in range(len(t) - 49):
            first.setdefault(t[p : p + 50], i)
    expected = Counter()
    for i, t in texts:
        data = t.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < (last if i is None else i):
                gone[p : p + 50] = b"\1" * 50
        expected[i, sum(gone), bytes(b for b, g in zip(data, gone) if not g)] += 1
    return expected


def test_repeated_passages(docs):
    assert Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()) == without_repeats(TEXTS)


def test_passage_with_many_surroundings_is_compared_in_blocks(spark):
    texts = [(i, f"{i * i} {i % 7} came by. {LINE}Then {i % 5} left, {i} stayed.") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    met = repeated_passages._meet(repeated_passages._pack_stretches(docs, 1).toPandas(), 8)
    assert met["split"].any() and met[met["open"]].groupby("block").size().max() <= 8
    rows = repeated_passages.remove_repeats(docs, 8).collect()
    assert Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in rows) == without_repeats(texts)


def test_text_that_occurs_once_stays(spark):
    # Made-up letters: each pair has one name, and content hashes that agree in 40 bits.
    texts = [
        "lbxuhfcdanizvskykxrerejfshhdwtnpmyiwzfpfxmsnsucdug", "idjyrkwntxrbiwdhkxrerejfshhdwtnpmyzrxwsufdufxuhtwt",
        "wqficfqlorajulqynxrerejfshhdwtnpmlrmkrtzgvctczfoyr", "zxescoaqdpejggtvcxrerejfshhdwtnpmqnbmfnlzcdaphauhj",
    ]
    rows = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert {r.doc_id: bytes(r.kept).decode() for r in rows.collect()} == dict(enumerate(texts))


def test_fingerprints_are_exact_for_small_sets_and_merge(docs, spark):
    rows = sketch.edit_report(docs).collect()
    assert len(rows) == len(ROWS)
    story = {r.doc_id: r for r in rows if r.doc_id in (1, 3)}
    assert story[1].fingerprint == story[3].fingerprint
    a, b = (sketch.from_text(story[i].fingerprint)[0] for i in (1, 3))
    assert sketch.resemblance(a, b) == 1.0 and abs(sketch.distinct_count(a) / len(shingles(TEXTS[0][1])) - 1) < 0.3
    parts = sketch.fingerprints(docs).withColumn("g", F.lit(1))
    merged = sketch.from_text(sketch.merged_fingerprints(parts, "g").first().fingerprint)[0]
    every = set().union(*(sketch.from_text(r.fingerprint)[0].tolist() for r in parts.collect()))
    assert merged.tolist() == sorted(every)[: sketch.K]


def test_personal_data(docs):
    row = next(r for r in personal_data.find_personal_data(docs).collect() if r.doc_id == 12)
    text = dict(TEXTS)[12]
    found = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in row.base.split(","))]
    assert found == [
        ("email", "ann.lee@example.com"), ("phone", "+1 (202) 555-0143"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"),
    ]
    assert set(row.base.split(",")) <= set(row.spans.split(","))
    covered = next(r for r in personal_data.redact(docs).collect() if r.doc_id == 12)
    assert "[EMAIL]" in covered.text and "4111" not in covered.text and covered.n_chars == len(covered.text)


def test_quality_on_held_out_labels(spark, data_root):
    table = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    judged = quality.judge_quality(table("documents"), table("labels").where(~held_out))
    share = judged.join(table("labels").where(held_out), "doc_id").agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert share > 0.95


def test_filters_keep_columns_and_one_of_each(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good(docs, labels).count() == len(ROWS)
    exact = exact_dedup.drop_copies(docs)
    assert exact.columns == docs.columns and exact.count() == len({re.sub(r"\s", "", t) for _, t in TEXTS})
    near = near_duplicates.drop_near_duplicates(docs)
    assert near.columns == docs.columns and {1} == {r.doc_id for r in near.collect()} & {1, 2, 3, 4}


def test_empty_tables(no_docs, spark, tokenizers_dir):
    byte, word = f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/word_bpe_49k.json"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for rows in (
        encode_documents(no_docs, byte), packing.pack_documents(no_docs, byte), exact_dedup.drop_copies(no_docs),
        near_duplicates.drop_near_duplicates(no_docs), repeated_passages.remove_repeats(no_docs), sketch.edit_report(no_docs),
        personal_data.redact(no_docs), quality.keep_good(no_docs, labels),
        token_files.read_token_files(token_files.write_token_files(no_docs, word)),
    ):
        assert rows.count() == 0
