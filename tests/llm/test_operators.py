"""The corpus operators against brute-force versions on small rows made up for these tests."""

import base64
import datetime as dt
import gzip
import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import (decontaminate, language, licenses, mixing, quality, simhash, suffixes,
                           token_counts, topk, warc)
from tidewater.operators import components
from tidewater.session import work_dir

SYLLABLES = {"en": "the ing and tion er th wh ea ou st", "fr": "eau oux que tre é à en ment oi la",
             "de": "sch ung ver ü keit ein ß pf ch der"}


def words(rng, n, lang="en"):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def docs_of(spark, texts, **extra):
    """Rows ``doc_id, text`` with column names that operators use inside, holding other things."""
    rows = [(i, t, "x", -1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, score double").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    long = words(rng, 9000)
    return [None, "", " \n\t", "one", "two words", "É ü ß", long, long, "a" * 3000, words(rng, 50), words(rng, 50, "fr")]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(7, i) for i in range(8, 60)] + [(-5, 300), (300, 301), (2, 2)]
    rng.shuffle(links)
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(found[i] == 100 for i in range(100, 141))
    assert all(found[i] == 7 for i in range(7, 60))
    assert found[301] == found[300] == found[-5] == -5
    none = spark.createDataFrame([], "a bigint, b bigint")
    assert components.components(none).count() == 0


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    parts = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(spark, odd_texts):
    rng = random.Random(2)
    base = words(rng, 400)
    texts = odd_texts + [base, base] + [base + " " + words(rng, 2) for _ in range(30)]
    prints = [plain_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    found = by_id(simhash.near_duplicates(docs_of(spark, texts)))
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == root
    kept = simhash.drop_near_duplicates(docs_of(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root))
    assert {r.fingerprint for r in kept} == {"x"}


@pytest.mark.parametrize("long_list", [1_000, 8])
def test_close_links_miss_no_pair(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for p in list(prints)[:20]:  # a cloud of close values around some
        for _ in range(40):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    keys = np.zeros(len(prints), np.int64)
    a, b = simhash._links(keys, np.array(prints), 2)
    root = {i: i for i in range(len(prints))}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, y in zip(a.tolist(), b.tolist()):
        root[top(x)] = top(y)
    if long_list == 1_000:  # one list holds all: each close pair is joined, and no other
        for i, j in combinations(range(len(prints)), 2):
            if ((prints[i] ^ prints[j]) & (2 ** 64 - 1)).bit_count() <= 2:
                assert top(i) == top(j)
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()
    joined = {p: p for p in prints}

    def up(p):
        while joined[p] != p:
            p = joined[p]
        return p

    for r in links:
        assert r.a in joined and r.b in joined
        joined[up(r.a)] = up(r.b)
    for p, q in combinations(prints, 2):
        if ((p ^ q) & (2 ** 64 - 1)).bit_count() <= 2:
            assert up(p) == up(q)


def plain_repeats(texts, width):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield len(t), sum(gone), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1])), kept


@pytest.mark.parametrize("large_group", [10_000, 1])
def test_repeated_passages(spark, odd_texts, large_group):
    rng = random.Random(5)
    passage, other = words(rng, 60), words(rng, 45, "fr")
    texts = odd_texts + [f"{words(rng, rng.randint(0, 80))} {passage} {words(rng, 30)}" for _ in range(12)]
    texts += [f"{words(rng, 40)}{other}", f"{other[1:]}{words(rng, 5)}", "ab " * 200, f"{words(rng, 90)} {'ab ' * 90}",
              passage[:199], other[-201:], "x" * 199 + "y", "z" + "x" * 199]
    edited = words(rng, 300).split()
    for _ in range(6):
        copy = list(edited)
        copy[rng.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    found = by_id(suffixes.repeat_report(docs_of(spark, texts), large_group=large_group))
    for i, (size, removed, spans, kept) in enumerate(plain_repeats(texts, 200)):
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (size, removed, spans, kept), i
    if large_group > 1:
        left = by_id(suffixes.remove_repeats(docs_of(spark, texts)))
        assert left[1].text == left[0].text == "" and left[3].text == "one" and left[3].fingerprint == "x"


def test_repeats_cut_through_characters(spark):
    texts = ["é" * 150 + "a", "é" * 150 + "b", "x"]
    left = by_id(suffixes.remove_repeats(docs_of(spark, texts)))
    assert [left[i].text for i in range(3)] == ["a", "b", "x"]


def test_top_k(spark):
    rng = random.Random(6)
    vectors = [(i, [rng.uniform(-1, 1) if rng.random() < 0.7 else 0.0 for _ in range(12)]) for i in range(330)]
    vectors += [(i, vectors[1][1]) for i in range(400, 440)]  # ties
    vectors += [(500, None), (600, [None] * 12), (700, [float("nan")] * 12), (None, [1.0] * 12), (801, [0.5] * 12)]
    df = spark.createDataFrame(vectors, "vec_id bigint, e array<float>").repartition(4)
    rows = df.where(topk.is_finite("e")).select("vec_id", topk.quantised("e").alias("vector"))
    fine = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors
            if i is not None and v and None not in v and not np.isnan(v).any()}
    expected = [(q, n + 1, i, -s) for q in fine if q % 100 == 0
                for n, (s, i) in enumerate(sorted((-int(fine[q] @ v), i) for i, v in fine.items() if i != q)[:10])]
    for sizes in ({}, {"candidates_per_block": 50, "queries_per_block": 2}):
        found = topk.top_k(rows, F.col("vec_id") % 100 == 0, **sizes).collect()
        assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_k(rows.limit(0), F.lit(True)).count() == 0


def test_mixing_meets_every_budget(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "b", "b", "ü", None]), rng.choice([0, 1, 7, 30, 900])) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint").withColumn("target", F.lit("old"))
    found = mixing.mix_sources(df, "source", "size", ["doc_id"], rows_per_range=40).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(sizes[s] == r.source_size for r in found for s in [r.source])
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-3
    assert all(abs(taken[s] - targets[s]) < 1 + 1e-6 for s in sizes)
    open_ = {s: targets[s] / w for s, w in zip(["a", "b", "ü", None], [5, 2, 1, 5]) if targets[s] < 3 * sizes[s] - 1e-6}
    assert max(open_.values()) - min(open_.values()) < 1e-6
    again = mixing.mix_sources(df.repartition(7), "source", "size", ["doc_id"]).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)
    assert mixing.mix_sources(df.limit(0), "source", "size", ["doc_id"]).count() == 0


def test_shares_of_capped_sources():
    assert mixing.share_out([10, 1000, 0], [5, 2, 1]) == [30.0, 980.0, 0.0]
    assert mixing.share_out([], []) == []


def test_token_counts(spark, odd_texts):
    vocabulary = [b" th", b"the", b" the", b"tion", b"ing", b"ti", b" eau", b"oux", b"ingth", b"thethe", "é".encode()]
    single = {bytes([b]) for b in range(256)}

    def plain(word):
        word, n = b" " + word, 0
        while word:
            size = max(k for k in range(1, len(word) + 1) if word[:k] in single or word[:k] in vocabulary)
            word, n = word[size:], n + 1
        return n

    found = by_id(token_counts.count_tokens(docs_of(spark, odd_texts), vocabulary))
    for i, text in enumerate(odd_texts):
        split = (text or "").encode().split()
        assert (found[i].n_words, found[i].n_tokens) == (len(split), sum(map(plain, split)))
        assert found[i].fingerprint == "x"


def test_archives_round_trip(spark):
    pages = [(3, "http://a/x y", "<p>é</p>"), (1, None, "same"), (2, "u", "same"), (9, "u", "same"), (4, "u", None),
             (5, "v", ""), (6, "w", "a\r\n\r\nb" * 9000), (2, "u", "same"), (None, "n", "same"), (None, "n", "alone")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    index = warc.archive_pages(df, work_dir(spark, "test-warc"))
    found = warc.read_records(index).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    payload = {digest(h): h or "" for _, _, h in pages}
    assert Counter((r.page_id, r.payload_digest) for r in found) == Counter((i, digest(h)) for i, _, h in pages)
    groups = defaultdict(list)
    for r in found:
        assert r.payload_bytes == len(payload[r.payload_digest].encode())
        groups[r.payload_digest].append(r)
    for rows in groups.values():
        first = [r for r in rows if r.record_type == "response"]
        assert len(first) == 1 and first[0].refers_to is None
        ids = [r.page_id for r in rows if r.page_id is not None]
        assert first[0].page_id == min(ids, default=None)
        assert all(r.refers_to == first[0].page_id for r in rows if r.record_type == "revisit")
    archives = {r.archive for r in index.collect()}
    for archive in archives:  # any gzip reader can read a whole archive
        data = gzip.open(archive.removeprefix("file:")).read()
        assert data.count(b"WARC/1.1\r\n") == index.where(F.col("archive") == archive).count()
    assert warc.read_records(warc.archive_pages(df.limit(0), work_dir(spark, "test-warc"))).count() == 0


def test_small_payloads_are_never_revisits(spark):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long" * 9), (4, "u", "long" * 9)],
                               "page_id bigint, url string, html string")
    kinds = warc.records(df, min_revisit_bytes=10).select(
        F.regexp_extract("record", r"Page-ID: (\d+)", 1), F.regexp_extract("record", r"WARC-Type: (\w+)", 1)).collect()
    assert dict(map(tuple, kinds)) == {"1": "response", "2": "response", "3": "response", "4": "revisit"}


def test_archive_dates_are_utc_in_any_session_zone(spark):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        record = warc.records(pages).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    written = dt.datetime.fromisoformat(record.split("WARC-Date: ")[1].split("\r\n")[0])
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=10)



def test_license_notices(spark, odd_texts):
    rng = random.Random(8)
    texts = odd_texts + [
        f"{words(rng, 70)} Released under the MIT\nLicense. {words(rng, 40)}", "permit license", "mit license mit-license",
        f"{words(rng, 200)}\nLicensed under CC BY-NC 4.0.", "the GNU General Public License, version 3", "mit License é",
        "you may not use this file except in compliance with their License", "cc by nc", "éMIT license"]
    found = by_id(licenses.scan_licenses(docs_of(spark, texts)))
    n = len(odd_texts)
    assert [found[n + i].labels for i in range(9)] == ["mit", "", "mit", "cc-by-nc", "gpl", "mit", "apache", "", ""]
    assert found[n + 3].base_labels == ""
    assert (found[n].n_base, found[n].first_word, found[n].last_word, found[n].score) == (1, 73, 73, 1.0)
    assert (found[n + 2].n_base, found[n + 2].first_word, found[n + 2].last_word) == (2, 0, 2)
    assert 0.9 <= found[n + 6].score < 1 and found[0].n_words == 0 and found[0].first_word is None
    assert found[6].n_words == 9000


def test_a_notice_beside_a_larger_one_counts(spark):
    by, sa, nc = (f"licensed under CC {kind} 4.0" for kind in ("BY", "BY-SA", "BY-NC"))
    cases = {
        f"Text {by}, images {sa}": "cc-by,cc-by-sa", f"Images {sa}, text {by}": "cc-by,cc-by-sa", sa: "cc-by-sa",
        f"{sa}. {sa}. {sa}": "cc-by-sa", f"Version 4.0, {sa}": "cc-by-sa", f"{sa}, images {nc}": "cc-by-nc,cc-by-sa",
        f"{sa}, images {nc}, text {by}": "cc-by,cc-by-nc,cc-by-sa", "CC BY-SA 4.0 licensed, under way": "cc-by-sa",
        "; ".join([sa] * 40): "cc-by-sa", by: "cc-by"}
    found = by_id(licenses.scan_licenses(docs_of(spark, [*cases, f"{by}. Il aime sa maison. {by}"])))
    assert {text: found[i].labels for i, text in enumerate(cases)} == cases
    assert "cc-by" in found[len(cases)].labels.split(",")
    own = {"cc by": "cc-by", "cc by sa": "cc-by-sa"}
    found = by_id(licenses.scan_licenses(docs_of(spark, ["CC BY-SA", "CC BY or CC BY-SA"]), templates=own))
    assert [found[i].labels for i in range(2)] == ["cc-by-sa", "cc-by,cc-by-sa"]


def test_template_join_finds_what_comparing_all_finds(spark):
    rng = random.Random(9)
    pool = sorted({w for t in licenses.TEMPLATES for w in t.split()})
    texts = [" ".join(rng.choices(pool, k=rng.randint(1, 150))) for _ in range(60)]
    for t in list(licenses.TEMPLATES) * 3:
        w = t.split()
        rng.shuffle(w)
        texts.append(" ".join(rng.choices(pool, k=rng.randint(0, 50)) + w[rng.randint(0, 2):]))
    found = by_id(licenses.scan_licenses(docs_of(spark, texts)))

    def alone(template, w):
        small = next(t.split() for t in licenses.TEMPLATES if set(t.split()) == template)
        larger = [(t.split(), 0.9 * len(set(t.split()))) for t in licenses.TEMPLATES if template < set(t.split())]
        return licenses.stands_alone(list(enumerate(w)), small, len(template), larger)

    for i, text in enumerate(texts):
        w, expected = text.split(), set()
        for start in range(-32, len(w), 32):
            block = set(w[max(0, start):start + 64])
            matched = [(set(t.split()), label) for t, label in licenses.TEMPLATES.items()]
            matched = [(t, label) for t, label in matched if len(t & block) >= 0.9 * len(t) - 1e-9]
            expected |= {label for t, label in matched if not any(t < other for other, _ in matched) or alone(t, w)}
        assert set(filter(None, found[i].labels.split(","))) - set(found[i].base_labels.split(",")) == \
            expected - set(found[i].base_labels.split(",")), text


def test_benchmark_passages(spark, odd_texts):
    rng = random.Random(10)
    items = [words(rng, 40), words(rng, 25), words(rng, 15), "only six words in this one", "too short", None, ""]
    changed = items[0].split()
    for place in (7, 19, 30):
        changed[place] = "otherword"
    texts = odd_texts + [
        f"{words(rng, 30)} {items[0].upper()}! {words(rng, 9)}", f"{words(rng, 5)} {' '.join(changed)}", items[2],
        f"{words(rng, 20)} {' '.join(items[1].split()[:14])} {words(rng, 20)}", f"So: ONLY six words, in this one {words(rng, 4)}",
        f"{words(rng, 20)} {' '.join(items[1].split()[:7])} {words(rng, 20)}", "too short"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    n = len(odd_texts)
    found = {(r.doc_id - n, r.item_id): r for r in decontaminate.benchmark_overlaps(docs_of(spark, texts), bench, shortest=5).collect()}
    assert set(found) == {(0, 0), (1, 0), (2, 2), (3, 1), (4, 3)}
    assert (found[0, 0].doc_word, found[0, 0].n_equal, found[0, 0].share) == (30, 40, 1.0)
    assert (found[1, 0].n_words, found[1, 0].n_equal) == (40, 37)
    clean = decontaminate.drop_contaminated(docs_of(spark, texts), bench, shortest=5)
    assert {r.doc_id - n for r in clean.collect()} == {*range(-n, 0), 5, 6}
    assert decontaminate.benchmark_overlaps(docs_of(spark, texts), bench.limit(0)).count() == 0


def test_every_overlap_within_the_limits_counts():
    rng = random.Random(12)
    passages = decontaminate._Passages([0, 1], [words(rng, 15), words(rng, 60)], decontaminate.MASKS)
    for n in (2, 3):
        for places in combinations(range(15), n):
            text = passages.words[0].copy()
            text[list(places)] = 0
            assert passages.overlap(text, 0, 0)[2] == 15 - n, places
    text = passages.words[1].copy()
    text[13:60:3] = 0  # a copied run beside a rest with too many other words
    start, length, equal = passages.overlap(text, 1, 0)
    assert start == 0 and equal > 13 and equal >= 0.8 * length
    text[10:] = 0
    assert passages.overlap(text, 1, 0) is None


def test_seeds_hit_every_overlap_within_the_limits():
    masks = [sum(1 << i for i, used in enumerate(mask) if used == "1") for mask in decontaminate.MASKS]
    for n in range(12, 30):  # a longer stretch has a half of 15 words or more with the same share
        replaced = np.array([sum(1 << i for i in places) for places in combinations(range(n), min(n - 12, n // 5))])
        missed = np.ones(len(replaced), bool)
        for mask in masks:
            for shift in range(n - decontaminate.SPAN + 1):
                missed &= (replaced & mask << shift) != 0
        assert not missed.any(), (n, missed.sum())


def test_case_and_punctuation_of_any_script_do_not_count(spark):
    rng = random.Random(13)
    items = [words(rng, 15, "fr"), words(rng, 15, "de"), "Ο λόγος της γης και της θάλασσας είναι παλιός όσο ο κόσμος"]
    texts = [f"{words(rng, 9)} «{change(item)}» {words(rng, 9)}" for item in items for change in (str.upper, str.title)]
    texts += [f"“{item.replace(' ', '—')}”…" for item in items]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontaminate.benchmark_overlaps(docs_of(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {
        (i, item, 1.0) for i, item in enumerate([0, 0, 1, 1, 2, 2, 0, 1, 2])}
    assert decontaminate.drop_contaminated(docs_of(spark, texts), bench).count() == 0


def test_benchmark_in_blocks(spark, monkeypatch):
    rng = random.Random(11)
    items = [words(rng, 30) for _ in range(12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    monkeypatch.setattr(decontaminate, "WORDS_PER_BLOCK", 100)
    found = decontaminate.benchmark_overlaps(docs_of(spark, items), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(i, i) for i in range(12)}
    assert decontaminate.drop_contaminated(docs_of(spark, items), bench).count() == 0


def test_quality_on_held_out_texts(spark, odd_texts):
    rng = random.Random(12)
    good = [words(rng, rng.randint(20, 120)) for _ in range(150)]
    junk = [" ".join(w + rng.choice(["!!", "###", "%%"]) for w in words(rng, rng.randint(20, 120)).upper().split())
            for _ in range(150)]
    texts = good + junk + odd_texts
    labels = [(i, int(i < 150)) for i in range(300)] + [(None, 1), (3, None), (5, 1)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    docs = docs_of(spark, texts)
    found = by_id(quality.quality_scores(docs, labels, learn_from=F.col("doc_id") % 5 != 0))
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    held_out = [i for i in range(300) if i % 5 == 0]
    assert sum(found[i].predicted == int(i < 150) for i in held_out) >= 0.95 * len(held_out)
    kept = {r.doc_id for r in quality.drop_low_quality(docs, labels).collect()}
    assert len(kept & set(range(150))) >= 145 and len(kept & set(range(150, 300))) <= 5
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(docs.limit(0), labels).count() == 0


def test_language_on_held_out_texts(spark, odd_texts):
    rng = random.Random(13)
    rows = [(i, words(rng, rng.randint(5, 90), lang), lang) for i, lang in enumerate(["en", "fr", "de"] * 80)]
    rows += [(1000 + i, t, None) for i, t in enumerate(odd_texts)] + [(2000, "12 -- 34", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    found = by_id(language.identify(docs, learn_from=F.col("doc_id") % 4 != 1))
    held_out = [r for r in rows[:240] if r[0] % 4 == 1]
    assert sum(found[i].lang_pred == lang for i, _, lang in held_out) >= 0.95 * len(held_out)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 2000)] == ["und"] * 4
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(docs, learn_from=F.lit(False)).collect()} == {"und"}
