"""Byte-level BPE by a tokenization automaton.

The automaton reads tokens and accepts exactly the token sequences that BPE
produces.  It starts with one state that loops on every byte.  Each merge
(u, v) adds a gadget: the state after u is split so that v can no longer
follow, and the new token uv becomes an arc wherever u was one, leading to the
state that v led to.  A split only takes one arc away, so a state is stored as
the arcs it lost and when, and inherits the rest.

A word is encoded by following arcs that spell it; the automaton leaves one
such path.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import regex
import tiktoken
from pyspark.sql import DataFrame

from tidemark.llm.corpus import map_chunks, texts_as_bytes

#: The split of byte-level BPE, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space inside a run of white space: cutting there would split the run. May match too much.
INNER_SPACE = re.compile(rb"[\x09-\x0d\x1c-\x20\x80-\x8a\x9f\xa0\xa8\xa9\xaf] (?:[\x09-\x0d\x1c-\x20\xc2\xe1-\xe3]|\Z)")
CACHED_WORDS = 900_000
CACHED_ARCS = 500_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Accepts the sequences of token ids that applying ``merges`` in order produces."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.tokens = {label: token for token, label in labels.items()}
        self.longest = max(map(len, self.tokens), default=1)
        self.lost: dict[tuple[int, int], int] = {}  # (state's token, arc) -> merge that took the arc away
        self.made: dict[int, tuple[int, int, int]] = {}  # token -> its merge and parts
        for time, (left, right, token) in enumerate(merges):
            if token in self.made:
                raise ValueError(f"token {token} has two merges")
            self.lost[left, right] = time
            self.made[token] = (time, left, right)
        self.arcs: dict[int, bool] = {}
        self.alone: dict[int, bool] = {}

    def follows(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc for ``token``."""
        key = before << 32 | token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) > CACHED_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._find(before, token)
        return known

    def _find(self, before: int, token: int) -> bool:
        # The state after uv is that after v as it was then, so later losses of v don't count.
        state, until = before, len(self.made)
        while True:
            # An arc uv was added where u was still an arc, so later losses of u don't count.
            arc, added = token, len(self.made)
            while True:
                time = self.lost.get((state, arc))
                if time is not None and time < until and time <= added:
                    return False
                if arc not in self.made:
                    break
                added, arc, _ = self.made[arc]
            if state not in self.made:
                return True
            until, _, state = self.made[state]

    def encode(self, word: bytes) -> list[int]:
        whole = self.tokens.get(word)
        if whole is not None and self._whole(whole):
            return [whole]
        path: list[int] = []
        ends = [0]
        tried = [min(len(word), self.longest) + 1]
        dead: set[tuple[int, int]] = set()  # places and states without a way to the end
        while ends[-1] < len(word):
            start, size = ends[-1], tried[-1] - 1
            before = path[-1] if path else -1
            while size:
                token = self.tokens.get(word[start : start + size])
                if token is not None and (start + size, token) not in dead and (before < 0 or self.follows(before, token)):
                    break
                size -= 1
            if size:
                tried[-1] = size
                path.append(token)
                ends.append(start + size)
                tried.append(min(len(word) - start - size, self.longest) + 1)
            else:
                dead.add((start, before))
                path.pop()
                ends.pop()
                tried.pop()
        return path

    def _whole(self, token: int) -> bool:
        """Whether BPE reaches ``token`` from its own bytes."""
        known = self.alone.get(token)
        if known is None:
            made = self.made.get(token)
            known = made is None or (self._whole(made[1]) and self._whole(made[2]) and self._joins(*made))
            self.alone[token] = known
        return known

    def _joins(self, time: int, left: int, right: int) -> bool:
        """Whether left and right still stood side by side when they were merged."""
        self.lost.pop((left, right))
        try:
            return self._find(left, right)
        finally:
            self.lost[left, right] = time


class ByteBpe:
    """Encodes UTF-8 texts to little-endian 32-bit token ids, and back.

    Texts are cut before spaces and the ids of each piece are remembered, up to
    ``CACHED_WORDS`` pieces; rarer pieces are encoded again.  Cutting is safe
    unless a space lies inside a run of white space; such texts go through the
    regular split as a whole.
    """

    def __init__(self, tokenizer_json: str, library: bool = False):
        """``library``: leave single words to tiktoken, which gives the same ids faster."""
        spec = json.loads(tokenizer_json)
        symbols, vocab = byte_symbols(), spec["model"]["vocab"]
        self.added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        labels = {i: bytes(symbols[c] for c in t) for t, i in vocab.items() if t.encode() not in self.added}
        if library:
            ranks = {label: i for i, label in labels.items()}
            core = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
            self.encode_word = core._encode_single_piece
        else:
            pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
            self.encode_word = MergeAutomaton(labels, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]).encode
        self.labels = labels | {i: t for t, i in self.added.items()}
        self.special = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or rb"(?!)")
        self.marks = {mark: self._ids(mark) for mark in (b".", b",")}
        self.known: dict[bytes, bytes] = {}  # words after a space
        self.starts: dict[bytes, bytes] = {}  # words after a line break

    def encode(self, text: bytes) -> bytes:
        """The ids of a text; strings of added tokens in it become those tokens."""
        out, start = [], 0
        if any(t in text for t in self.added):
            for m in self.special.finditer(text):
                out += [self._plain(text[start : m.start()]), self.added[m[0]].to_bytes(4, "little")]
                start = m.end()
        return b"".join([*out, self._plain(text[start:])]) if out else self._plain(text)

    def decode(self, ids: Iterator[int]) -> bytes:
        return b"".join(map(self.labels.__getitem__, ids))

    def _plain(self, text: bytes) -> bytes:
        if INNER_SPACE.search(text):
            return self._split(text)
        first, *rest = text.split(b" ")
        ids = list(map(self.known.get, rest))
        at = -1
        for _ in range(ids.count(None)):
            at = ids.index(None, at + 1)
            ids[at] = self._piece(rest[at])
        return b"".join([self._split(first), *ids])

    def _piece(self, word: bytes) -> bytes:
        """The ids of a space and ``word``."""
        ids = self.known.get(word)
        if ids is not None:
            return ids
        if word[-1:] in self.marks and word[-2:-1].isalpha():
            return self._piece(word[:-1]) + self.marks[word[-1:]]
        line, _, rest = word.partition(b"\n")
        if rest in self.starts and 0x20 < line[-1:][0] < 0x80 if line else False:
            return self._piece(line) + self.starts[rest]
        text = word.decode()
        if b"\n" in word:
            if line and all(len(part.split()) == 1 and part == part.strip() for part in text.split("\n")):
                return self._piece(line) + b"".join([self._line_start(part) for part in rest.split(b"\n")])
            return self._split(b" " + word)
        ids = self._ids(b" " + word) if text.isalpha() else self._split(b" " + word)
        self._keep(self.known, word, ids)
        return ids

    def _line_start(self, word: bytes) -> bytes:
        """The ids of a line break and ``word``, which has no white space."""
        ids = self.starts.get(word)
        if ids is None:
            ids = self._ids(b"\n") + self._split(word)
            self._keep(self.starts, word, ids)
        return ids

    def _keep(self, known: dict[bytes, bytes], word: bytes, ids: bytes) -> None:
        if len(self.known) + len(self.starts) < CACHED_WORDS and len(word) <= 32:
            known[word] = ids

    def _split(self, text: bytes) -> bytes:
        return b"".join([self._ids(p.encode()) for p in SPLIT.findall(text.decode())])

    def _ids(self, piece: bytes) -> bytes:
        return b"".join([t.to_bytes(4, "little") for t in self.encode_word(piece)])


_LOADED: dict[tuple[str, bool], ByteBpe] = {}


def load_bpe(tokenizer_json: str, library: bool = False) -> ByteBpe:
    """The tokenizer of this Python process, built once and kept between tasks."""
    key = (hashlib.sha256(tokenizer_json.encode()).hexdigest(), library)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(tokenizer_json, library)
    return _LOADED[key]


def shared_text(docs: DataFrame, path: str) -> Callable[[], str]:
    """Read a small model file here and hand its content to every executor."""
    with open(path, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    return lambda: sent.value


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text and the text decoded from them.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    decoded (UTF-8).  A null text counts as empty and has no ids.
    """
    spec = shared_text(docs, tokenizer_path)

    def make():
        bpe = load_bpe(spec())

        def apply(rows):
            ids = [bpe.encode(data) for _, data in rows]
            yield {
                "doc_id": [r[0] for r in rows],
                "n_tokens": [len(i) // 4 for i in ids],
                "ids": ids,
                "decoded": [bpe.decode(memoryview(i).cast("I")) for i in ids],
            }

        return apply

    return map_chunks(texts_as_bytes(docs), make, "doc_id long, n_tokens long, ids binary, decoded binary")
