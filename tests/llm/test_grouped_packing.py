"""Plans and packed documents: everything in its place once, and few sequences."""

import random
import struct
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from odd_rows import ROWS
from tokenizers import Tokenizer

from tidemark.llm.grouped_packing import best_configuration, pack_tightly, plan_sequences


def sequences(plan):
    """The (offset, length) of every document by sequence, checking that ranks are given once."""
    found, ranks = defaultdict(list), Counter()
    for length, rank, n, first, each, offset in plan.runs:
        assert rank == ranks[length]
        ranks[length] += n
        for i in range(n):
            found[first + i // each].append((offset + i % each * length, length))
    return found, ranks


def plain_best_fit(lengths, window):
    """Sequences needed when the longest go first, each where it fits best."""
    room = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(room, length)
        insort(room, (room.pop(at) if at < len(room) else window) - length)
    return len(room)


@pytest.mark.parametrize("groups", [1, 3, 12])
def test_plan_places_every_document_without_gaps(groups):
    rng = random.Random(groups)
    for _ in range(150):
        counts = Counter(rng.randint(1, 32) for _ in range(rng.randint(1, 200)))
        plan = plan_sequences(dict(counts), 32, groups)
        found, ranks = sequences(plan)
        assert ranks == counts and sorted(found) == list(range(plan.sequences))
        for held in found.values():
            end = 0
            for offset, length in sorted(held):
                assert offset == end
                end += length
            assert end <= 32


def test_configurations_save_sequences():
    # Longest first, the longer half goes in pairs and the shorter in threes; mixed, more sequences hold three.
    counts = {length: 20 for length in range(1000, 2000)}
    assert plan_sequences(counts, 4096, 48).sequences < 0.96 * plain_best_fit(Counter(counts).elements(), 4096)
    short = {length: 4096 // length for length in range(1, 900)} | {3000: 50, 4096: 7}
    assert plan_sequences(short, 4096, 12).sequences == -(-sum(n * c for n, c in short.items()) // 4096)


def test_best_configuration_is_the_best_of_all():
    sizes, worth = np.array([47, 31, 20]), np.array([1.0, 0.65, 0.4])
    value, counts = best_configuration(sizes, worth, 100)
    fitting = [c for c in product(range(6), repeat=3) if np.dot(c, sizes) <= 100]
    assert value == pytest.approx(max(np.dot(c, worth) for c in fitting)) == pytest.approx(np.dot(counts, worth))
    assert tuple(counts) in fitting


def test_packed_documents_hold_what_the_library_gives(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    rows = pack_tightly(docs.repartition(3), path, window=512).collect()
    library = Tokenizer.from_file(path)
    expected = Counter((i, (*library.encode(t or "", add_special_tokens=False).ids, 1)) for i, t in ROWS)

    pieces = Counter()
    for (doc_id, ids), n in expected.items():
        for piece, a in enumerate(range(0, len(ids), 512)):
            pieces[doc_id, piece, a, ids[a : a + 512]] += n
    assert Counter((r.doc_id, r.piece, r.start, struct.unpack(f"<{r.length}I", r.ids)) for r in rows) == pieces

    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    assert len(held) <= plain_best_fit([r.length for r in rows], 512)


def test_no_documents(no_docs, tokenizers_dir):
    assert pack_tightly(no_docs, f"{tokenizers_dir}/word_bpe_49k.json").collect() == []
