"""Token ids in compressed files that readers open document by document.

A file holds one Zstandard frame per document with its ids as little-endian
unsigned 32-bit integers, then one frame with the documents' ids as signed
64-bit integers, then a seek table: a skippable frame with each frame's
compressed size, size and checksum (the low half of its XXH64), the number of
frames, a flag byte and a magic number.  This is the public seekable format, so
any Zstandard tool can also decompress the whole file.  A reader needs the
table and the frames it wants, nothing else.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tidemark.llm.bpe import byte_symbols, shared_text
from tidemark.llm.corpus import map_chunks, shuffle_partitions, stored, texts_as_bytes
from tidemark.session import new_work_dir

SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
END_TOKEN = 1
CACHED_WORDS = 900_000
#: Small Latin letters, none of which is made of others or changes in lower case.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: Punctuation between a letter and white space is a word of its own. An apostrophe may not be.
MARKS = rf"([{LETTERS}])([!-&(-/:-@\[-`{{-~]+\s)"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that every executor can reach."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class FrameWriter:
    def __init__(self, path: str, level: int = 1):
        store, name = open_store(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(name, compression=None)
        self.pack = zstandard.ZstdCompressor(level=level, write_content_size=True).compress
        self.table: list[bytes] = []
        self.doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self._frame(ids)

    def _frame(self, data: bytes) -> None:
        frame = self.pack(data)
        self.out.write(frame)
        self.table.append(ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        known = [NO_ID if d is None else d for d in self.doc_ids]
        self._frame(np.array(known, "<i8").tobytes())
        table = b"".join(self.table) + FOOTER.pack(len(self.table), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


#: Stands for a null doc_id in a file.
NO_ID = -(1 << 63)


class FrameReader:
    def __init__(self, path: str):
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        n, flags, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(n * ENTRY.size, size - FOOTER.size - n * ENTRY.size)
        self.table = np.frombuffer(table, "<u4").reshape(n, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        self.unpack = zstandard.ZstdDecompressor().decompress
        self.doc_ids = np.frombuffer(self.frame(n - 1), "<i8")

    def frame(self, i: int) -> bytes:
        packed, size, checksum = self.table[i].tolist()
        data = self.unpack(self.file.read_at(packed, int(self.starts[i])), max_output_size=size) if size else b""
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """doc_id, ids before it in the file, and ids, of the wanted documents or all."""
        starts = np.concatenate([[0], np.cumsum(self.table[:, 1] // 4)]).tolist()
        keep = np.arange(len(self.doc_ids))
        if wanted is not None:
            keep = np.flatnonzero(np.isin(self.doc_ids, list(wanted)))
        for i in keep.tolist():
            doc_id = int(self.doc_ids[i])
            yield None if doc_id == NO_ID else doc_id, starts[i], self.frame(i)


class WordTokenizer:
    """Encodes texts as the tokenizers library does, but every word only once.

    For tokenizers that lower-case, drop white space and split there: a word's
    ids then don't depend on its neighbours.  Texts that may hold a special
    token go to the library whole.  Words of nothing but small Latin letters are
    what the normalizer and the split leave alone, so the library's model gets
    them directly, many at a time.
    """

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_padding()
        self.library.no_truncation()
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.model = Tokenizer(self.library.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items() if byte != 0x20}
        suffix = getattr(self.library.model, "end_of_word_suffix", None)
        vocab = self.library.get_vocab()
        self.last = np.zeros(max(vocab.values(), default=0) + 1, bool)  # ids that end a word
        self.last[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True
        # A tokenizer that does more to letters, such as dropping accents, shows it here.
        tried = [f"{a}{b}".encode() for a in LETTERS for b in LETTERS]
        self.direct = self._model(tried) == self._library(tried)

    def _library(self, texts: list[bytes]) -> list[bytes]:
        found = self.library.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _model(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of small Latin letters."""
        text = b" ".join(words).decode("latin-1").translate(self.symbols)
        ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        whole = [any(s in t for s in self.special) for t in texts]
        by_library = iter(self._library([t for t, w in zip(texts, whole) if w]))
        others = pa.array([b"" if w else t for t, w in zip(texts, whole)], pa.large_binary()).cast(pa.large_string())
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(others), MARKS, r"\1 \2"))
        words = split.values.dictionary_encode()
        ids = pa.array(self._words(_listed(words.dictionary)), pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [next(by_library) if w else bytes(data[a:b]) for w, a, b in zip(whole, ends, ends[1:])]

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The ids of different words."""
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        plain = [w for w in new if PLAIN.fullmatch(w)] if self.direct else []
        missing = dict(zip(plain, self._model(plain)))
        other = [w for w in new if w not in missing]
        missing |= zip(other, self._library(other))
        if len(self.known) < CACHED_WORDS:
            self.known |= {w: ids for w, ids in missing.items() if len(w) <= 32}
        return [missing[w] if ids is None else ids for w, ids in zip(words, found)]


def _listed(words: pa.LargeStringArray) -> list[bytes]:
    """Words without spaces as Python values, which one split makes faster than one call for each."""
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    joined = pc.binary_join_element_wise(words, empty, space).buffers()[2]
    return joined.to_pybytes().split(b" ")[: len(words)]


_LOADED: dict[str, WordTokenizer] = {}


def load_tokenizer(spec: str) -> WordTokenizer:
    """The tokenizer of this Python process, kept between tasks with its words."""
    if spec not in _LOADED:
        _LOADED.clear()
        _LOADED[spec] = WordTokenizer(spec)
    return _LOADED[spec]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_token: int = END_TOKEN, folder: str | None = None) -> DataFrame:
    """Encode every whole text, in ascending doc_id order, into files below ``folder``.

    Returns one row per file: path, start (ids in the files before it), n_docs,
    n_tokens.  A null text counts as empty and has the end token alone; null
    doc_ids come first, repeated ones follow each other by text.  Every attempt
    of a task writes a file of its own and only finished ones are returned, so
    a lost executor leaves no half-written file among them.
    """
    spec = shared_text(docs, tokenizer_path)
    folder = folder or new_work_dir(docs.sparkSession, "tokens")
    end = end_token.to_bytes(4, "little")
    ordered = (
        texts_as_bytes(docs)
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "data")
    )

    def make():
        tokenizer = load_tokenizer(spec())
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
        writer: list[FrameWriter] = []
        total = 0

        def apply(rows):
            nonlocal total
            if rows is not None:
                writer[:] = writer or [FrameWriter(path)]
                for (doc_id, _), ids in zip(rows, tokenizer.encode([data for _, data in rows])):
                    writer[0].add(doc_id, ids + end)
                    total += len(ids) // 4 + 1
            elif writer:
                writer[0].close()
                yield {"part": [part], "path": [path], "n_docs": [len(writer[0].doc_ids)], "n_tokens": [total]}

        return apply

    files = stored(map_chunks(ordered, make, "part long, path string, n_docs long, n_tokens long", at_end=True), "token-files")
    # One row per file, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens")


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids of the given documents, or all, from their files."""
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, before in zip(frame["path"], frame["start"]):
                held, size = [], 0
                for doc_id, start, ids in FrameReader(path).documents(doc_ids):
                    held.append((doc_id, before + start, len(ids) // 4, ids))
                    size += len(ids)
                    if size > 4 << 20:
                        yield pd.DataFrame(held, columns=["doc_id", "start", "n_tokens", "ids"]).astype({"doc_id": "Int64"})
                        held, size = [], 0
                yield pd.DataFrame(held, columns=["doc_id", "start", "n_tokens", "ids"]).astype({"doc_id": "Int64"})

    return files.select("path", "start").repartition(shuffle_partitions(files.sparkSession)).mapInPandas(read, schema)
