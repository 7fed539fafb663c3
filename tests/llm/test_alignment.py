"""Aligned tokens against a plain version on whole texts. All texts are made up for these tests."""

import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm import alignment
from tidewater.llm.byte_level import byte_values

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "one", "Hello there,  general\n\n\tKenobi ", "<|endoftext|> <s>x</s> <0x41>", "日本語 𝒳é ok é",
         "taken ▁ for a space", "tokenization unbelievable tokenization", "a  b\x00c", "x" * 3000] + ["the same words again"] * 3


def joined_ends(tokens):
    at, ends = 0, {}
    for i, token in enumerate(tokens):
        at += len(token)
        ends[at] = i
    return ends


def test_alignment_of_odd_texts(spark):
    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    values = byte_values()
    assert sorted(values.values()) == list(range(256))
    piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
    want, count = [], Counter()
    for text in TEXTS:
        ids = a.encode(" " + text, add_special_tokens=False) if text else None
        a_ids, b_ids = (ids.ids, b.encode(text)) if text else ([], [])
        a_bytes = [bytes(values[c] for c in token) for token in ids.tokens] if text else []
        b_bytes = [piece(b.id_to_piece(i)) for i in b_ids]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            want.append((0, 0, "", Counter()))
            continue
        a_ends, b_ends = joined_ends(a_bytes), joined_ends(b_bytes)
        groups, links, i, j = [], Counter(), 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append("|".join(",".join(map(str, part)) for part in (a_ids[i:a_ends[end] + 1], b_ids[j:b_ends[end] + 1])))
            i, j = a_ends[end] + 1, b_ends[end] + 1
            links[a_ids[i - 1], b_ids[j - 1]] += 1
        want.append((len(a_ids), len(b_ids), ";".join(groups), links))
        count += links
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, links string")
    aligned = alignment.align(docs.repartition(2), BYTE_LEVEL, PIECES)
    found = {r.doc_id: r for r in aligned.collect()}
    assert [(r.n_a, r.n_b, r.groups, Counter({(x.a, x.b): x.n for x in r.links})) for _, r in sorted(found.items())] == want
    assert want[7][0] == 0 and want[5][0] > 0
    best = defaultdict(int)
    for (_, token), n in count.items():
        best[token] = max(best[token], n)
    counted = {r.doc_id: (r.n_best, r.count_sum) for r in alignment.with_link_counts(aligned).collect()}
    assert [counted[i] for i in range(len(TEXTS))] == [
        (sum(n for k, n in links.items() if count[k] == best[k[1]]), sum(n * count[k] for k, n in links.items()))
        for *_, links in want]
    assert alignment.with_link_counts(aligned.limit(0)).count() == 0


def test_new_words_of_many_texts_are_aligned_together(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 4)
    known, learnt = alignment.aligner(open(BYTE_LEVEL).read(), open(PIECES, "rb").read()), []
    learn = known._learn
    monkeypatch.setattr(known, "_learn", lambda words: (learnt.append(words), learn(words)))
    known._forget()

    def aligned(texts):
        words = known.words_of(texts)
        return known.groups(words, len(texts)), known.links(words, len(texts)).to_pylist()

    first = aligned(["one two", None, "two three", "one ▁ two"])
    assert learnt == [["one", "two", "three", "▁"]]
    assert first[0][1] == first[0][3] == "" and first[1][3] == []
    assert [x[:1] + x[2:3] for x in first] == [aligned(["one two", "two three"])[i] for i in (0, 1)] and len(learnt) == 1
    aligned(["four"])
    assert aligned(["one two", None, "two three", "one ▁ two"]) == first and len(learnt) == 3  # forgotten, then learnt again
