"""Text functions against plain versions on random strings, which are made up from few characters."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import token_files
from tidemark.llm.bpe import load_bpe
from tidemark.llm.personal_data import luhn, pattern_spans
from tidemark.llm.signature_tree import link_groups, linked

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    checks = (
        lambda m: True,
        lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)),
        lambda m: 10 <= len(digits(m)) <= 15,
    )
    return sorted(
        (m.start(), kind, m.end()) for kind, (p, ok) in enumerate(zip((EMAIL, IP, CARD, PHONE), checks)) for m in re.finditer(p, text) if ok(m)
    )


@settings(max_examples=2_000, deadline=None)
@given(st.text(alphabet="01245 .-+@aé_(", max_size=60))
def test_pattern_spans(text):
    assert pattern_spans(text) == plain_spans(text)


def test_tokens_of_random_texts(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    with open(path, encoding="utf-8") as f:
        bpe = load_bpe(f.read())

    @settings(max_examples=2_000, deadline=None)
    @given(st.text(alphabet="aethinsTE  \n\t.,'1é漢  \x1c\U0001f600", max_size=40) | st.text(max_size=20))
    def check(text):
        ids = np.frombuffer(bpe.encode(text.encode()), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids) == text.encode()

    check()


@pytest.mark.parametrize("cached", [token_files.CACHED_WORDS, 0])
def test_words_without_tokens(tokenizers_dir, monkeypatch, cached):
    monkeypatch.setattr(token_files, "CACHED_WORDS", cached)
    with open(f"{tokenizers_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        words = token_files.WordTokenizer(f.read())
    texts = [f"one {space * n} two.\n{space * n}\nthree" for space in "\u00a0\u3000\u2003" for n in (1, 11, 17, 40)]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode([t.encode() for t in texts])]
        assert found == [words.library.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_random_texts(tokenizers_dir):
    with open(f"{tokenizers_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        words = token_files.WordTokenizer(f.read())

    @settings(max_examples=1_000, deadline=None)
    @given(st.lists(st.text(alphabet="aethsTEéÉß×ÿ  \n\t.,'!%1漢\u0301\x1c\x85", max_size=40) | st.text(max_size=20), max_size=5))
    def check(texts):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode([t.encode() for t in texts])]
        assert found == [words.library.encode(t, add_special_tokens=False).ids for t in texts]

    check()


def test_new_words_of_letters_are_encoded_together(tokenizers_dir, monkeypatch):
    with open(f"{tokenizers_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        words = token_files.WordTokenizer(f.read())
    alone, library = [], words._library
    monkeypatch.setattr(words, "_library", lambda texts: alone.extend(texts) or library(texts))
    text = "Seldom, été (seen) words!! mañana. R2D2"
    assert np.frombuffer(words.encode([text.encode()])[0], "<u4").tolist() == words.library.encode(text, add_special_tokens=False).ids
    assert sorted(alone) == [b"!!", b"(seen", b")", b",", b".", b"r2d2"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=30))
def test_signature_tree_finds_every_link(sets):
    arrays = [np.array(sorted(s), np.uint64) * np.uint64(0x9E3779B97F4A7C15 >> 8) for s in sets]
    arrays = [np.sort(a) for a in arrays]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if linked(arrays[a], arrays[b]):
                label = [label[b] if v == label[a] else v for v in label]
    found = link_groups(arrays).tolist()
    assert len(set(zip(label, found))) == len(set(label)) == len(set(found))
