"""Operators on documents against plain versions that hold every pair, string or count."""

import glob
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from listwash.llm import decontaminate, jaccard_join, mixing, ngram_scores, quality_rules, repeats, simple8b, token_files
from listwash.llm.jobs import read, tokenizer_path
from listwash.llm.token_cache import TokenCache
from listwash.session import shared_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    own = words((text or "").translate(LOWER))
    return {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} or ({tuple(own)} if own else set())


@pytest.mark.parametrize("width,up,down", [(4, 85, 100), (5, 8, 10), (2, 5, 10)])
def test_near_duplicates_equal_all_pairs(docs, texts, width, up, down):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    part = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and shared * down >= up * len(sets[a] | sets[b]) and part[a] != part[b]:
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    found = jaccard_join.near_duplicates(docs, width, up / down).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), part[i]) for i in sets}


def test_only_sets_with_candidates_are_sent(spark, docs):
    nodes = [r.node for r in jaccard_join.set_keys(docs.select("doc_id", "text"), 3).filter("n_shingles > 0").select("node").distinct().collect()]
    wanted = nodes[::5]
    sent = jaccard_join.set_values(docs.select("doc_id", "text"), 3, spark.createDataFrame([(n,) for n in wanted], "node long"))
    assert {r.node for r in sent.collect()} == set(wanted)


@pytest.mark.parametrize("most", [1000, 0])
def test_near_duplicates_far_from_their_centre(spark, most, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MOST_APART", most)  # both ways to search round a centre
    # Made-up texts: each shares its first words with all, and most of the rest with its neighbours.
    own = [[f"w{k}" for k in range(60)] + [f"v{k}" for k in range(4 * i, 4 * i + 60)] for i in range(12)]
    rows = [(i, " ".join(w)) for i, w in enumerate(own)] + [(100, " ".join(f"u{k}" for k in range(120)))]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 0.9).collect()
    assert {r.doc_id: r.component_id for r in found} == {**dict.fromkeys(range(12), 0), 100: 100}
    kept = glob.glob(os.path.join(shared_dir(spark), "listwash", "shingle_sets", "*"))
    assert not kept, "the sets fill the disk after their last use"


@pytest.mark.parametrize("most", [20_000, 2])
def test_cut_repeats_equals_a_scan_of_all_strings(docs, texts, most, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", most)  # both ways to compare contexts
    seen, want = set(), {}
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(raw, gone) if not g))
    found = repeats.cut_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


def test_scores_equal_plain_counts(docs, texts):
    own = {i: words((t or "").translate(LOWER)) for i, t in texts.items()}
    single, double = Counter(w for d in own.values() for w in d), Counter(p for d in own.values() for p in zip(d, d[1:]))
    for r in ngram_scores.score(docs).collect():
        d = own[r.doc_id]
        mine, pairs = Counter(d), Counter(zip(d, d[1:]))
        rest, total = max(sum(single.values()) - len(d), 1), 0.0
        for k, w in enumerate(d):
            value = ((single[w] - mine[w]) or 0.4) / rest
            if k:
                p = (d[k - 1], w)
                n = double[p] - pairs[p]
                value = n / (single[p[0]] - mine[p[0]]) if n else 0.4 * value
            total += math.log(value)
        assert r.n_words == len(d)
        assert r.log_score == pytest.approx(total) if d else r.log_score is None


def test_scoring_needs_little_memory_beside_the_texts():
    rng = np.random.default_rng(3)
    data = np.frombuffer(b" ".join(b"%x" % n for n in rng.integers(1 << 12, 1 << 20, 1_300_000)), np.uint8)
    offsets = np.append(np.arange(0, len(data), 2000), len(data))
    tracemalloc.start()
    chunk = ngram_scores.Chunk(pa.array(range(len(offsets) - 1)), data, offsets)
    n_words, sums = chunk.scores(chunk.grams()[1] * 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_words.sum() >= 1_300_000 and np.isfinite(sums).all()
    assert peak < 20 * len(data)


def test_quality_counts_and_verdicts(docs, texts):
    for r in quality_rules.judge(docs, tokenizer_path("piece_bpe_32k.model")).collect():
        text = texts[r.doc_id] or ""
        own = words(text)
        windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(own) < 10 or len(covered) > 0.2 * len(own))
        assert not (r.base_failed and r.kept)


def test_words_with_runs_of_symbols_are_not_kept(spark, sf001):
    found = [r for r in quality_rules.judge(read(spark, sf001, "documents"), tokenizer_path("piece_bpe_32k.model")).collect() if not r.base_failed]
    noisy = [r.kept for r in found if r.n_symbols > 0.2 * r.word_chars]
    clean = [r.kept for r in found if r.n_symbols <= 0.05 * r.word_chars]
    assert noisy and not any(noisy)
    assert sum(clean) >= 0.99 * len(clean)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_round_trip(spark, docs, texts, name):
    # Made-up texts around the string of a special token.
    marked = dict(enumerate(["before <|endoftext|> after", "x  <|endoftext|><|endoftext|>", "<|endoftext|"], 5000))
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(marked.items()), "doc_id long, text string"))
    texts = texts | marked
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    start, want = 0, []
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_table(docs, tokenizer_path(name)).collect())) == want


def test_pieces_used_most_are_tokenised_once():
    cache, asked = TokenCache(limit=40), Counter()

    def tokens(keys):
        def tokenise(new):
            asked.update(keys[i] for i in new)
            return [[int(keys[i]), 7] for i in new]

        return cache.expand(cache.places(keys, tokenise)).tolist()

    for k in range(20):  # two pieces recur among ever new ones
        keys = ["1", "2", "1", *map(str, range(100 + 15 * k, 115 + 15 * k))]
        assert tokens(keys) == [t for key in keys for t in (int(key), 7)]
    assert set(asked.values()) == {1}
    assert len(cache.place) <= 60


def test_letters_beyond_the_basic_plane_are_encoded_as_by_the_library():
    made_up = ["plain words, ²x x² it's", "𝒜bc 𝒜's 𐐀𐐁 x𐐀 \U0001f600a b\U0001f600", "ʼn ß éa 中文 ١٢ a١"]
    encoder = token_files.TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    ids, sizes = encoder.encode(made_up)
    want = [e.ids for e in Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode_batch(made_up, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_simple8b_keeps_every_value():
    rng = np.random.default_rng(1)
    cases = [rng.integers(0, top, n).astype(np.uint64) for top in (1, 2, 900, 50_000, 2**62) for n in (0, 1, 61, 5000)]
    for values in [*cases, np.array([2**64 - 1, 3, 2**60 - 1, 2**60, 2**64 - 1, 2**64 - 1, 0], np.uint64)]:
        assert (simple8b.decode(simple8b.encode(values), len(values)) == values).all()


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in mixing.mix(docs).collect()}
    assert {r.doc_id: r.size for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    sources = {r.source: (r.source_size, r.target) for r in rows}
    whole = sum(size for size, _ in sources.values())
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * whole)
    for source, (size, target) in sources.items():
        taken = sum(r.taken for r in rows if r.source == source)
        assert target <= 2 * size * (1 + 1e-9) and abs(taken - target) <= 2, source


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_passages_with_few_edits_are_found(spark, docs, texts):
    item = texts[4][:200]
    changed = item[:50] + "zz" + item[52:120] + item[123:]
    rows = [(900, f"before {changed} after"), (901, item.translate({b: a for a, b in LOWER.items()}).replace(" ", "\n")), (902, item[:90]), (903, None), (904, item[::-1])]
    found = decontaminate.find_passages(
        docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string")),
        spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string"),
    ).collect()
    hits = {r.doc_id: r for r in found}
    with_item = {i for i, t in texts.items() if t and item.lower() in re.sub(r"\s", " ", t.lower())}
    assert with_item | {900, 901} <= set(hits) and not {902, 903, 904} & set(hits) and {r.item_id for r in found} == {1}
    assert hits[900].edits == edits(item.encode(), changed.encode()) and hits[901].edits == 0


def test_short_items_are_found_beside_a_long_one():
    # Made-up letters: 300 short documents around an item of 200 bytes each, and one item of 100,000 bytes.
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdefghij klmnop", k=n))
    items = [(i, letters(200)) for i in range(300)]
    parts = [(letters(rng.randint(0, 900)) + item + letters(rng.randint(0, 900))).encode() for _, item in items]
    offsets = np.cumsum([0, *map(len, parts)])
    index = decontaminate.Items([*items, (300, letters(100_000))], 8, 0.1)
    found = index.find(np.frombuffer(b"".join(parts), np.uint8), offsets)
    assert {k: v[0] for k, v in found.items()} == {(i, i): 0 for i in range(300)}


def test_empty_tables(spark, no_docs):
    piece, byte = tokenizer_path("piece_bpe_32k.model"), tokenizer_path("byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        jaccard_join.near_duplicates(no_docs),
        repeats.cut_repeats(no_docs),
        ngram_scores.score(no_docs),
        quality_rules.judge(no_docs, piece),
        token_files.token_table(no_docs, byte),
        mixing.mix(no_docs),
        decontaminate.find_passages(no_docs, items),
    ):
        assert result.collect() == []
