"""Corpus operators against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import time
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hydromart.llm import chat, dedup, mixing, packing, queries, secrets, sharding, simhash, toxicity, vectors, warc
from hydromart.llm.common import saved
from hydromart.session import fresh_folder

DOC = "doc_id long, text string, lang string, source string, n_chars long"
BLANK = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_docs(spark, odd_root):
    return spark.read.parquet(f"{odd_root}/documents.parquet").collect()


def documents(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))], DOC)


# ---- shards -------------------------------------------------------------------------

def test_shards_of_equal_bytes(spark, odd_root, odd_docs):
    rows = queries.shard_by_bytes(spark, odd_root).collect()
    text = {r.doc_id: r.text for r in odd_docs}
    assert sorted(r.doc_id for r in rows) == sorted(text)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        data = (text[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "bytes")
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(r["size"] for r in rows)
    assert set(sizes) <= set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 2 * longest


def test_one_text_of_a_third_of_the_rows_is_spread(spark):
    docs = documents(spark, ["same text here"] * 1000 + [f"text number {i}" for i in range(2000)])
    rows = sharding.shard_documents(docs, 8).groupBy("shard").agg(F.sum("size").alias("b")).collect()
    mean = sum(r.b for r in rows) / 8
    assert len(rows) == 8 and all(abs(r.b - mean) < 0.02 * mean for r in rows)


def test_rows_equal_in_every_column_are_spread(spark):
    same = [(7, "same text", 1)] * 1000 + [(i, f"text number {i}", 1) for i in range(2000)]
    rows = sharding.shard_documents(spark.createDataFrame(same, "doc_id long, text string, Key int"), 8)
    shards = defaultdict(list)
    for r in rows.collect():
        shards[r.shard].append((r["size"], r.slot))
    mean = sum(n for s in shards.values() for n, _ in s) / 8
    assert len(shards) == 8 and all(abs(sum(n for n, _ in s) - mean) < 0.02 * mean for s in shards.values())
    assert all(sorted(slot for _, slot in s) == list(range(len(s))) for s in shards.values())
    with pytest.raises(ValueError, match="slot"):
        sharding.shard_documents(documents(spark, ["a"]).withColumn("Slot", F.lit(1)))


def test_small_groups_of_equal_texts_stay_together(spark):
    docs = documents(spark, [f"text number {i // 2}" for i in range(8000)])
    shards = defaultdict(set)
    for r in sharding.shard_documents(docs, 4).select("text", "shard").collect():
        shards[r.text].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


@pytest.mark.parametrize("texts", [[], [None], ["", None, "", "x"]])
def test_tiny_tables(spark, texts):
    docs = documents(spark, texts)
    assert sharding.shard_documents(docs).count() == len(texts)
    assert packing.pack(packing.token_pieces(docs, queries.default_tokenizer())).count() == len(texts)
    assert simhash.near_groups(docs).count() == len(texts)
    assert mixing.mix_sources(docs).places.count() == len(texts)
    assert mixing.mixed_documents(docs).count() == sum(bool(t) for t in texts)
    assert dedup.exact_groups(docs).count() == len(texts)
    assert secrets.find_secrets(docs).count() == len(texts)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, labels).collect())


# ---- archives -----------------------------------------------------------------------

def test_archive_round_trip(spark):
    # made-up payloads, some of which look like parts of an archive
    payloads = [None, "", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x\r", "\nx", "é" * 50, "b" * 95 + "\r\n" * 9,
                "é" * 50, "", "tail\r\n", "\r\n", "b" * 95 + "\r\n" * 9, "é" * 50, "\r\n\r\n", "ab\r\r\nc"]
    ids = [7, 3, 5, 8, 9, 12, 11, 10, 2, 1, 20, 21, 12, None, 30]
    pages = spark.createDataFrame([(i, "http://x/\r\ny" if i else None, p) for i, p in zip(ids, payloads)],
                                  "id long, uri string, payload string").repartition(3)
    for least in (0, 60):
        folder = fresh_folder(spark, "warc-test")
        warc.write_archive(pages, folder, "2020-01-01T00:00:00Z", min_bytes=least, chunk=10)
        found = [tuple(r) for r in warc.read_archive(spark, folder).collect()]
        by_payload, expected = defaultdict(list), []
        for i, p in zip(ids, payloads):
            by_payload[(p or "").encode()].append(i)
        for data, group in by_payload.items():
            group.sort(key=lambda i: (i is None, i))
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            for k, i in enumerate(group):
                again = k > 0 and len(data) >= least
                expected.append((i, len(data), digest, "revisit" if again else "response", group[0] if again else None))
        assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_large_payloads_are_cut_in_linear_time(spark):
    # made-up payload of 24 MB, with characters of one to four bytes
    text = "aé€😀" * 2_400_000
    pages = spark.createDataFrame([(1, "u", text)], "id long, uri string, payload string")
    started = time.monotonic()
    chunks = warc.chunk_table(pages).select("number", "data", "last", "bytes", "digest").orderBy("number").collect()
    assert time.monotonic() - started < 20
    assert "".join(c.data for c in chunks) == text and [c.last for c in chunks] == [False] * (len(chunks) - 1) + [True]
    whole = text.encode()
    assert (chunks[-1].bytes, chunks[-1].digest) == (len(whole), base64.b32encode(hashlib.sha1(whole).digest()).decode())


def test_archive_of_all_pages(spark, odd_root):
    pages = spark.read.parquet(f"{odd_root}/pages.parquet").collect()
    rows = queries.archive_pages(spark, odd_root).collect()
    want = Counter((p.page_id, len((p.html or "").encode()),
                    base64.b32encode(hashlib.sha1((p.html or "").encode()).digest()).decode()) for p in pages)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in rows) == want
    assert sum(r.record_type == "response" for r in rows) == len({p.html or "" for p in pages})


# ---- packing ------------------------------------------------------------------------

def test_packing_covers_every_token(spark, odd_root, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    rows = queries.pack_documents(spark, odd_root).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for d in odd_docs:
        ids = tokenizer.encode(d.text or "", add_special_tokens=False).ids + [0]
        at = 0
        for k, r in enumerate(sorted(pieces[d.doc_id], key=lambda r: r.piece)):
            part = ids[at:at + 2048]
            assert (r.piece, r.start, r.length, r.ids_crc32) == (
                k, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
            at += len(part)
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 2048) + 1


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(rng.integers(1, 50)) for n in rng.integers(1, 101, 30)}
    plan, used = packing.plan_sequences(counts, 100), Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 100 and times > 0
        for n in lengths:
            used[n] += times
    assert used == counts


# ---- near and exact copies ----------------------------------------------------------

def plain_fingerprint(text):
    words = [w for w in BLANK.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(values, linked):
    group = list(range(len(values)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return [root(i) for i in range(len(values))]


def test_near_groups_of_all_documents(spark, odd_root, odd_docs):
    docs = sorted(odd_docs, key=lambda r: r.doc_id)
    prints = [plain_fingerprint(d.text) for d in docs]
    roots = components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    want = {d.doc_id: (f"{p:016x}", docs[r].doc_id) for d, p, r in zip(docs, prints, roots)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, odd_root).collect()} == want


def test_prints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b), dtype=np.uint64)
    assert all(np.intersect1d(x, y).size for x, y in zip(simhash.candidate_keys(a), simhash.candidate_keys(b)))


def test_chained_and_scattered_prints(spark, monkeypatch):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 60, dtype=np.uint64)]
    for p in prints[:20]:  # chains whose ends are far apart, and neighbours just out of reach
        for _ in range(8):
            p ^= sum({1 << int(b) for b in rng.choice(64, int(rng.integers(3, 7)), replace=False)})
            prints.append(p)
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)],
                                 "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: docs)
    found = {r.doc_id: r.component_id for r in simhash.near_groups(rows).collect()}
    assert [found[i] for i in range(len(prints))] == components(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_exact_groups_of_all_documents(spark, odd_root, odd_docs):
    groups = defaultdict(list)
    for d in odd_docs:
        groups[BLANK.sub(" ", d.text or "")].append(d.doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in queries.exact_duplicates(spark, odd_root).collect()} == want


def test_equal_hashes_of_different_texts_stay_apart(spark):
    docs = documents(spark, ["a b", "a\t b", "c", "a  b", "c", "d"])
    rows = dedup.exact_groups(docs, content_hash=lambda text: F.length(text)).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 0, 4: 2, 5: 5}


# ---- mixing -------------------------------------------------------------------------

def test_mix_meets_its_targets(spark, odd_root, odd_docs):
    rows = queries.mix_by_weight(spark, odd_root).collect()
    assert {r.doc_id: r["size"] for r in rows} == {
        d.doc_id: len([w for w in BLANK.split(d.text or "") if w]) for d in odd_docs}
    source, taken, target = {d.doc_id: d.source for d in odd_docs}, Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in rows))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.mix_by_weight(spark, odd_root).collect()))


def test_long_runs_of_blanks_are_counted_once(spark):
    texts = ["a" + " " * 1_000_000 + "b\tc ", " \n", "", None, "\xa0 x"]
    counts = documents(spark, texts).select("doc_id", mixing.word_count("text").alias("n")).orderBy("doc_id")
    assert [r.n for r in counts.collect()] == [3, 0, 0, 0, 2]


def test_excess_is_shared_again():
    assert mixing.targets([10, 100, 100], [5, 2, 1], 150, 2) == [20, pytest.approx(260 / 3), pytest.approx(130 / 3)]


@pytest.mark.parametrize("n", [1, 2, 3, 100, 1025])
def test_permutations(n):
    assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_mixed_texts_hold_the_drawn_words(spark):
    texts = [" ".join(f"w{d}x{i}" for i in range(n)) for d, n in enumerate((3, 700, 300, 2000, 50))]
    docs = documents(spark, texts, ["a", "b", "c", "c", None])
    mix = mixing.mix_sources(docs)
    drawn = {r.doc_id: r.n for r in mix.spans.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    rows = mixing.mixed_documents(docs).collect()
    assert {r.doc_id: len(r.text.split()) for r in rows} == drawn
    for r in rows:
        assert max(Counter(r.text.split()).values()) <= 2 and set(r.text.split()) <= set(texts[r.doc_id].split())


# ---- vectors ------------------------------------------------------------------------

def plain_search(rows, k=5):
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in good if i % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], good[i])), i) for i in good if i != q)[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    return out


def test_search_of_all_vectors(spark, odd_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_root}/embeddings.parquet").collect()]
    assert {tuple(r) for r in queries.top_products(spark, odd_root).collect()} == plain_search(rows)


def test_search_with_ties_and_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    rng = np.random.default_rng(0)
    rows = [(i, [1.0, 0.5]) for i in range(120)] + [(200 + i, [float(x) for x in rng.normal(size=2)]) for i in range(300)]
    rows += [(550, [0.0, 0.0]), (600, None), (650, [float("nan"), 1.0]), (700, [None, 1.0]), (750, [float("inf"), 1.0])]
    for some in (rows, rows[:3], []):
        found = vectors.quantised(spark.createDataFrame(some, schema))
        got = vectors.search(found, found.where("vec_id % 50 = 0"))
        assert {tuple(r) for r in got.collect()} == plain_search(some)


def test_search_of_a_pivot_in_several_files(spark, monkeypatch):
    # on a circle, so that the best of a query are near it and most of the index is left out
    rows = [(i, [round(1024 * f(i)) / 256 for f in (math.cos, math.sin)]) for i in range(3000)]

    def far_files_first(df, purpose):
        if purpose == "vector-index":
            return df.repartitionByRange(7, F.desc("distance")).sortWithinPartitions("pivot", "distance").coalesce(1)
        return saved(df, purpose)

    monkeypatch.setattr(vectors, "PIVOTS", 1)
    monkeypatch.setattr(vectors, "saved", far_files_first)
    found = vectors.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {tuple(r) for r in vectors.search(found, found.where("vec_id % 50 = 0")).collect()} == plain_search(rows)


# ---- chats --------------------------------------------------------------------------

def expected_digests(rows):
    chats = defaultdict(list)
    for c, turn, role, text in rows:
        chats[c].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for c, turns in chats.items():
        turns.sort()
        loss = "".join(t[3] for t in turns if t[2] == "assistant")
        whole = "".join(f"{t[2]}\n{t[3]}\n" for t in turns)
        out[c] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_chats_read_back(spark, odd_root):
    # made-up turns: control strings, line breaks in roles, missing values, long chats
    made = [(-1, 0, "system", "be brief <turn system\n"), (-1, None, None, None), (-2, 0, "a\n\\e>b", "\\l\\b<\\turn </turn>\n"),
            (None, 1, "assistant", "</turn>\n</turn>\n"), (None, 0, "user", ""), (-3, 0, "system", "s s s")]
    made += [(-3, i, ("user", "assistant")[i % 2], f"word{i} " * (i % 90 * 7)) for i in range(1, 200)]
    turns = spark.read.parquet(f"{odd_root}/conversations.parquet").select("conv_id", "turn", "role", "text")
    turns = turns.unionByName(spark.createDataFrame(made, turns.schema))
    found = {r.conv_id: tuple(r)[1:5] for r in queries.conversation_digests(turns).collect()}
    assert found == expected_digests(map(tuple, turns.collect()))


def test_windows_keep_system_turn_and_history(spark):
    # a made-up chat of ten-word turns
    turns = [(1, 0, "system", "rules")] + [(1, i, ("assistant", "user")[i % 2], f"t{i} " + "w " * 8) for i in range(1, 21)]
    rows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 50, 20)
    windows = sorted(rows.collect(), key=lambda r: r.window)
    assert all(w.text.startswith("<turn system\nrules") for w in windows)
    assert windows[0].repeated == 0 and all(w.repeated in (2, 3) for w in windows[1:])
    masked = "".join(w.text[s.start:s.start + s.length] for w in windows for s in w.loss)
    assert masked == "".join(t[3] for t in turns if t[2] == "assistant")


def test_only_single_turns_exceed_a_window(spark):
    # made-up chats with turns of very different lengths, some longer than a window
    draw = np.random.default_rng(5)
    turns = []
    for c in range(12):
        turns += [(c, 0, "system", "s " * int(draw.integers(0, 30)))] if c % 3 else []
        sizes = np.where(draw.random(80) < 0.1, draw.integers(60, 300, 80), draw.integers(0, 12 + 4 * c, 80))
        turns += [(c, i + 1, ("user", "assistant")[i % 2], "w " * int(n)) for i, n in enumerate(sizes)]
    rows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 120, 30).collect()
    for r in rows:
        sizes = [len(t.split()) - 1 for t in r.text.split("</turn>\n")[:-1]]  # role and text, without the mark
        own = len(sizes) - r.repeated
        assert sum(sizes) <= 120 or own == 1, (r.conv_id, r.window, sizes)
        history = sizes[1 if r.text.startswith("<turn system") else 0:r.repeated]
        assert r.window == 0 or sum(history) <= 30


# ---- toxicity -----------------------------------------------------------------------

def test_toxicity_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, root).join(labels, "doc_id").where("held_out").collect()
    ranked = sorted(rows, key=lambda r: r.score)
    positive = [i for i, r in enumerate(ranked) if r.toxic]
    area = (sum(positive) - len(positive) * (len(positive) - 1) / 2) / len(positive) / (len(rows) - len(positive))
    # some labels of these tables are wrong on purpose, so no score can reach 1
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    assert area > 0.92 and right > 0.9, (area, right)


def test_held_out_labels_do_not_matter(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    turned = labels.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("toxic"))
                               .otherwise(F.col("toxic")))
    scores = [sorted(map(tuple, toxicity.score_toxicity(docs, x).collect())) for x in (labels, turned)]
    assert scores[0] == scores[1]


def test_short_texts_are_scored_without_their_neighbours(spark):
    # made-up texts; the short ones stand before texts of both classes
    long = ["you vile rotten fool, be gone", "the river was calm this morning"]
    texts = [t for i in range(400) for t in (("vile", "calm", "", None, " ")[i % 5], long[i // 5 % 2])]
    labels = spark.createDataFrame([(i, int("vile" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int")
    scores = defaultdict(set)
    for r in toxicity.score_toxicity(documents(spark, texts).coalesce(1), labels).collect():
        scores[(texts[r.doc_id] or "").strip()].add(r.score)
    assert all(len(s) == 1 for s in scores.values()), scores
    assert min(scores["vile"]) > 0.5 > max(scores["calm"])


def test_every_gram_has_its_own_ratio(spark, monkeypatch):
    # made-up texts: two labelled ones, and others whose grams only the histories connect with them
    texts = ["vile vile fool", "a calm river, a calm day", "vilest calmer riverbed", "unseen words", None]
    kinds = [1, 0, None, None, None]
    monkeypatch.setattr(toxicity, "CHUNK", 20, raising=False)
    docs = documents(spark, texts)
    labelled = docs.join(spark.createDataFrame(list(enumerate(kinds)), "doc_id long, label int"), "doc_id")
    found = toxicity.add_peak(docs, toxicity.log_ratios(toxicity.gram_counts(labelled)), "peak").collect()

    split = [[t[i:i + 4] for i in range(len(t) - 3)] for t in (f"   {t or ''} " for t in texts)]
    every = {g for gs in split for g in gs}
    counts = {k: Counter(g for gs, kind in zip(split, kinds) if kind == k for g in gs) for k in (0, 1)}

    def likelihood(g, k):
        shared = sum(x[1:] == g[1:] for x in every) / sum(x[1:3] == g[1:3] for x in every)
        same = [n for x, n in counts[k].items() if x[:3] == g[:3]]
        return (max(counts[k][g] - 0.75, 0) + 0.75 * len(same) * shared) / sum(same) if same else shared

    for r in found:
        ratio = [math.log(likelihood(g, 1) / likelihood(g, 0)) for g in split[r.doc_id]]
        n = min(12, len(ratio))
        assert r.peak == pytest.approx(max(sum(ratio[i:i + n]) / n for i in range(len(ratio) - n + 1)), abs=1e-6)


# ---- secrets ------------------------------------------------------------------------

def plain_spans(text):
    kinds = (("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
             ("access", r"AKIA[A-Z0-9]+"), ("hex", r"[0-9a-f]+"))
    long = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(kinds)
             for m in re.finditer(p, text or "") if long[kind](m)]
    return [s[2] for s in sorted(found)]


def test_base_secrets_of_all_documents(spark, odd_root, odd_docs):
    want = {d.doc_id: plain_spans(d.text) for d in odd_docs}
    for r in queries.secret_spans(spark, odd_root).collect():
        base = want[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex")]
        assert [s for s in r.spans.split(",") if s and not s.startswith("novel")] == base


def test_new_strings_near_sensitive_words(spark):
    # made-up credentials and harmless strings of the same shape
    key = base64.b64encode(hashlib.sha256(b"made up").digest()).decode()[:40]
    texts = [f"Authorization: Bearer {key} and more", f"auth uses {uuid.UUID(int=0)}", f"a plain {key} without context",
             "the access key is application_configuration_2024", f"bearer {key}; bearer {key}",
             f"bearer {key} {'. ' * 245}{key}", f"bearer old={key}; bearer new={key}"]
    found = [r.n_novel for r in secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [1, 0, 0, 0, 2, 1, 2]


def test_keys_of_any_alphabet_are_new_and_names_are_not():
    # made-up credentials: letters, digits, hexadecimal and a long one; then names from code
    long = "".join(hashlib.sha256(bytes([i])).hexdigest().upper() for i in range(4))
    for key in ("kQxWzPvLmTnRbYcHdGfJsAeU", "8305917264083519274650", "9f3a9f1c07b3a1f9", long):
        assert [s[:3] for s in secrets.novel_spans(f"the bearer {key}.", [])] == [(11, 3, 11 + len(key))]
    for name in ("authentication_token_provider", "ApplicationAuthenticationManager", "SecretManagerServiceClient",
                 "customer-relationship-management", "=" * 40, "00000000-0000-0000-0000-000000000000"):
        assert secrets.novel_spans(f"the bearer {name}.", []) == []


def test_long_texts_of_sensitive_words_are_scanned_once():
    # made-up text and credential
    text = "token of the day " * 50_000 + "passphrase hX7q9ZkT2mVb4LwR8sNd"
    base = secrets.base_spans(text)
    assert base == [] and [s[3] for s in secrets.novel_spans(text, base)] == ["novel"]


# ---- rows that repeat an id, or have none --------------------------------------------

def test_stages_tell_rows_apart_without_their_ids(spark):
    own, copied = "a clean text that no other row has", "one two three four five"
    docs = spark.createDataFrame(
        [(1, copied, "a", 1), (5, copied, "a", 2), (5, own, "a", 3), (None, "a text without an id", "b", 4),
         (None, copied, "b", 5), (-7, "x y z", "b", 6), (-7, "x y z", "b", 6)],
        "doc_id long, text string, source string, row_number int")
    for stage in (dedup.drop_exact_copies, simhash.drop_near_copies):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert sorted(r.row_number for r in kept.collect()) == [1, 3, 4, 6]
    texts = {r.row_number: r.text for r in docs.collect()}
    mixed = mixing.mixed_documents(docs, weights=(1,), share=2.0).collect()
    assert len(mixed) == 7
    assert all(r.text == f"{texts[r.row_number]}\n{texts[r.row_number]}" for r in mixed)
