"""Packed sequences against plain tokenization. All texts are made up for these tests."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("the ing é and Ü ß 9 .,!' “”".split() + [",", "'s"], k=rng.randint(1, 4)))
    return [None, "", " \n\t", "x", "It's <|endoftext|> now", "a b\x0bc\x0cd\x1ce　f", "é É.", "ΟΔΟΣ. Σ",
            " ".join(word() for _ in range(9000))] + [" ".join(word() for _ in range(rng.randint(1, 900))) for _ in range(80)] * 2


def test_packed_sequences_hold_every_id_once(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts())], "doc_id bigint, text string, offset string")
    found = packing.pack(docs.repartition(2), TOKENIZER, window=256, tails_at_once=50).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    want = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts()]
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(want[r.doc_id])
        documents[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in enumerate(want):
        assert sum((part for _, part in sorted(documents[doc_id])), []) == ids
        assert [s for s, _ in sorted(documents[doc_id])] == np.cumsum([0] + [len(p) for _, p in sorted(documents[doc_id])])[:-1].tolist()
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= sum(map(len, want)) / 256 + 6  # one window at most is not full for each block of tails
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_differencing_gives_near_equal_windows():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 2048, 500)
    for n in (1, 7, 100):
        sums = np.bincount(packing.difference(sizes, n), sizes, n)
        assert sums.sum() == sizes.sum() and np.ptp(sums) <= 0.1 * sums.mean()
    assert packing.difference(np.array([5, 4, 3, 3]), 2).tolist() in ([0, 1, 1, 0], [1, 0, 0, 1])
    assert packing.fill(np.array([], int), 10) == []
