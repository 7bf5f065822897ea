"""Packing against the tokens it started from, and against best-fit packing of single pieces."""

import bisect
import os
import random

import numpy as np
import pytest

from tidyseries.llm.packing import pack, sequence_layouts, sequences, token_pieces

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no byte_bpe_50k.tiktoken")
def test_sequences_hold_every_document_once(spark):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    other.encode_special_tokens = True
    drawn = random.Random(1)
    texts = {i: " ".join(drawn.choices(["a", "été", "word", "<|endoftext|>", "1234"], k=drawn.randrange(40))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "x " * 500, 303: texts[7], 304: "y"}
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, length int, ids string")
    packed = pack(token_pieces(frame.repartition(4), VOCABULARY, limit=64), 64)
    rows = packed.collect()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(packed).collect()}
    used = {s: 0 for s in whole}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id] and r.length == len(r.ids) // 4
        used[r.sequence_id] += r.length
    assert {s: len(ids) for s, ids in whole.items()} == used and max(used.values()) <= 64
    for doc, text in texts.items():
        ids = other.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) == list(range(-(-len(ids) // 64)))
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.length == 64 for r in own[1:])
        assert sum((whole[r.sequence_id][r.offset:r.offset + r.length] for r in own), []) == ids
    assert len(whole) <= sum(used.values()) / 64 * 1.02 + 1
    assert pack(token_pieces(frame.limit(0), VOCABULARY)).count() == 0


def test_repeated_and_null_ids_are_packed_each(spark):
    rows = [(None, 0, 3)] * 5 + [(1, 0, 3)] * 4 + [(2, 0, 10)] * 2
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 10).collect()
    assert sorted((r.doc_id or 0, r.length) for r in packed) == sorted((d or 0, n) for d, _, n in rows)
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(rows) and len({r.sequence_id for r in packed}) == 5


def best_fit(lengths, limit):
    """Sequences needed when each piece, longest first, goes where it leaves the least room."""
    rooms, used = [], 0
    for length in sorted(lengths.tolist(), reverse=True):
        at = bisect.bisect_left(rooms, length)
        if at == len(rooms):
            used += 1
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else limit) - length)
    return used


@pytest.mark.parametrize("shape", ["uniform", "long", "short", "halves"])
def test_layouts_waste_little(shape):
    drawn = np.random.default_rng(8)
    lengths = {"uniform": drawn.integers(1, 2049, 20_000), "long": 2048 - drawn.geometric(0.004, 20_000) % 1500,
               "short": 1 + drawn.geometric(0.01, 20_000) % 2000, "halves": drawn.integers(600, 1025, 20_000)}[shape]
    plan = sequence_layouts(np.bincount(lengths, minlength=2049))
    full = np.append(plan["first"][1:], len(lengths)) - plan["first"]
    assert (full > 0).all() and full.sum() == len(lengths)
    used = int((plan["sequence"] + full // plan["each"]).max())
    assert used <= best_fit(lengths, 2048) * 1.006
