"""Every document job against a plain-Python version of the same rules, over small rows built for it."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwave.llm import queries as Q
from tagwave.llm import repeated_spans
from tagwave.llm.language_id import predictions
from tagwave.llm.line_frequency import depleted_documents

from .conftest import BENCHMARK, SECRET, document_rows

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ROWS = document_rows()
JOBS = [
    Q.line_quality, Q.packed_sequences, Q.secret_findings, Q.benchmark_overlap, Q.repeated_passages,
    Q.document_languages, Q.near_duplicate_classes, Q.balanced_shards, Q.document_token_counts,
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(frame):
    rows = frame.collect()
    assert len({r.doc_id for r in rows}) == len(rows) == len(ROWS)
    return {r.doc_id: r for r in rows}


def covered(n, starts, size):
    return len({i for s in starts for i in range(s, min(n, s + size))})


def library(name="word_bpe_49k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


@pytest.mark.parametrize("job", JOBS)
def test_null_and_repeated_ids_keep_every_row(spark, null_rows, job):
    wanted = spark.read.parquet(f"{null_rows}/documents.parquet").count()
    rows = job(spark, null_rows)
    if job is Q.packed_sequences:
        rows = rows.where("start = 0")
    assert rows.count() == wanted


def test_line_quality(spark, folder):
    got = by_id(Q.line_quality(spark, folder))
    for doc_id, text, *_ in ROWS:
        words, r = SPACED.findall(text or ""), got[doc_id]
        grams = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeats = covered(len(words), [i for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1], 8)
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeats)
        assert r.base_failed == (len(words) < 20 or 100 * repeats > 30 * len(words))
        assert not (r.kept and r.base_failed)
    framed = [got[d] for d, text, _, source, *_ in ROWS if source == "framed"]
    assert {r.depleted for r in framed if r.n_words < 20} == {True}
    assert {r.kept for r in framed if r.n_words > 20} == {True}
    assert not any(got[d].depleted for d, _, _, source, *_ in ROWS if source != "framed")


def test_framed_pages_are_depleted_on_hosts_of_any_size(spark):
    page = F.concat(F.lit("Home | About us | Contact | Imprint | Privacy\nAll rights reserved\n"), F.md5(F.col("id").cast("string")))
    hosts = [spark.range(n).select(
        (F.col("id") + first).alias("doc_id"), F.lit(host).alias("source"), (F.col("id") < 1200).alias("framed"),
        F.when(F.col("id") < 1200, page).otherwise(F.md5(F.col("id").cast("string"))).alias("text"),
    ) for host, n, first in (("small", 2000, 0), ("large", 40000, 10000))]
    pages = hosts[0].union(hosts[1])
    found = depleted_documents(pages).join(pages, "doc_id").groupBy("source", "framed", "depleted").count().collect()
    assert {tuple(r) for r in found} == {
        ("small", True, True, 1200), ("small", False, False, 800), ("large", True, True, 1200), ("large", False, False, 38800)}


def test_common_short_lines_in_varying_order_stay_on_hosts_of_any_size(spark):
    said = F.array(*[F.lit(f"{x}.") for x in ("Yes", "No", "Why", "Well", "Of course", "Maybe", "Right", "So", "Thanks", "Not now")] * 5)
    said = F.concat(said, F.array(*[F.concat(F.lit("word "), F.md5(F.concat("id", F.lit(f"/{i}")))) for i in range(40)]))
    for size in (3000, 30_000):
        talks = spark.range(size).select(F.col("id").alias("doc_id"), F.lit("talk").alias("source"), F.concat_ws(
            "\n", F.slice(F.shuffle(said, F.lit(5)), 1, 5)).alias("text"))
        found = depleted_documents(talks, least_share=0.6).groupBy("depleted").count().collect()
        assert {tuple(r) for r in found} == {(False, size)}


def test_packed_sequences(spark, folder):
    rows = Q.packed_sequences(spark, folder).collect()
    pieces, sequences, bpe = defaultdict(list), defaultdict(list), library()
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, *_ in ROWS:
        ids, at = [*bpe.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], dtype="<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 2


def test_secret_findings(spark, folder):
    got = by_id(Q.secret_findings(spark, folder))
    patterns = {
        "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), lambda m: len(m[2]) >= 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18), "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    }
    for doc_id, text, *_ in ROWS:
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, (p, good)) in enumerate(patterns.items()) for m in p.finditer(text or "") if good(m))
        listed = [f"{kind}:{a}:{b}" for a, _, kind, b in spans]
        assert got[doc_id].base_sha256 == sha(",".join(listed))
        assert [s for s in got[doc_id].spans.split(",") if s and not s.startswith("named")] == listed
        counts = Counter(kind for _, _, kind, _ in spans)
        assert (got[doc_id].n_assign, got[doc_id].n_access, got[doc_id].n_hex) == (counts["assign"], counts["access"], counts["hex"])
    text = ROWS[-1][1]
    named = {text[int(a):int(b)] for kind, a, b in (s.split(":") for s in got[ROWS[-1][0]].spans.split(",")) if kind == "named"}
    starts = {int(s.split(":")[1]) for s in got[ROWS[-1][0]].spans.split(",") if s.startswith("named")}
    assert named == {SECRET} and text.rindex(SECRET) in starts


def test_benchmark_overlap(spark, folder):
    got, word = by_id(Q.benchmark_overlap(spark, folder)), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    windows = defaultdict(set)
    for item, text in BENCHMARK:
        words = word.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    for doc_id, text, *_ in ROWS:
        words, hit, items = word.findall(lower(text)), set(), set()
        for window, found in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= found - {None}
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(items), bool(hit))
        assert r.items_sha256 == sha(",".join(sorted(items)))
    assert sum(r.contaminated for r in got.values()) >= 2


def without_repeats(rows):
    """Words, removed words and text left of each (doc_id, text), by 20-word windows that start earlier."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words, gone = SPACED.findall(text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeated_passages(spark, folder):
    got = by_id(Q.repeated_passages(spark, folder))
    for doc_id, n_words, n_removed, left in without_repeats([r[:2] for r in ROWS]):
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_sha256) == (n_words, n_removed, sha(left))
    assert sum(r.n_removed > 0 for r in got.values()) > 10


def test_short_loops_inside_a_document_are_removed(spark):
    # Made up for the test: each text loops 1 to 12 words of its own for 21 to 35 words; every third one has a copy.
    loops = [(size, period) for size in range(21, 36) for period in range(1, 13)]
    texts = [
        " ".join([f"a{n}x{i}" for i in range(9)] + [f"l{n}x{i % period}" for i in range(size)] + [f"z{n}x{i}" for i in range(9)])
        for n, (size, period) in enumerate(loops)
    ]
    rows = list(enumerate(texts + texts[::3]))
    got = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == list(without_repeats(rows))


def simhash(text):
    words = SPACED.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_classes(spark, folder):
    got = by_id(Q.near_duplicate_classes(spark, folder))
    prints = {doc_id: simhash(text) for doc_id, text, *_ in ROWS}
    classes = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and classes[a] < classes[b]:
                    classes[b], changed = classes[a], True
    assert {d: (r.fingerprint, r.component_id) for d, r in got.items()} == {d: (f"{prints[d]:016x}", classes[d]) for d in prints}


def test_balanced_shards(spark, folder):
    got, slots, sizes = by_id(Q.balanced_shards(spark, folder)), defaultdict(list), Counter()
    for doc_id, text, *_ in ROWS:
        r, raw = got[doc_id], (text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "bytes")
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    even, largest = sum(sizes.values()) / 8, max(r.size for r in got.values())
    assert all(abs(sizes[i] - even) <= largest for i in range(8))


def test_token_counts(spark, folder):
    got, bpe = by_id(Q.document_token_counts(spark, folder)), library()
    for doc_id, text, *_ in ROWS:
        n = len(bpe.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc_id].n_bytes, got[doc_id].n_tokens, got[doc_id].over_limit) == (len((text or "").encode()), n, n > 2048)


def test_languages_of_held_out_documents(spark, sf001):
    found = Q.document_languages(spark, sf001).where("held_out").join(Q.table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) / len(found) >= 0.95


def test_texts_without_letters_have_no_language(spark, folder):
    got = by_id(Q.document_languages(spark, folder))
    for doc_id, text, *_ in ROWS:
        assert (got[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= got[doc_id].score <= 1
        assert got[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)


def test_number_signs_and_other_scripts(spark, sf001):
    texts = ["½ ²", "Это обычный русский текст, который никто не размечал.", "これは日本語の文章です。誰も見ていません。", "1st"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = Q.language_model(Q.table(spark, sf001, "documents"))
    found = [r.found for r in rows.select("doc_id", predictions(F.col("text"), model).alias("found")).orderBy("doc_id").collect()]
    assert found[0] == ("und", 0) and found[3].lang != "und"
    assert all(r.score < 0.01 and r.lang in model.languages for r in found[1:3])
