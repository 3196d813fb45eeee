"""Helpers and operators that need no table of documents, and chat formatting over odd conversations.

All chats here are made up for the tests.
"""

import hashlib
import os
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagwave.llm import chat, language_id, simhash
from tagwave.llm import queries as Q
from tagwave.llm import words as W
from tagwave.llm.decontamination import contamination
from tagwave.llm.packing import pack_documents
from tagwave.llm.resharding import block_moves, bytes_staying, least_cost_flow
from tagwave.llm.secret_scan import find_secrets, redacted
from tagwave.llm.token_counts import _library, spliced_ids
from tagwave.llm.tokenizing import WordEncoder, tokenizer_path

from .conftest import CHATS


@given(st.lists(st.text(alphabet=" \n\x0b\x1caAéß日🙂9", max_size=30), max_size=8), st.integers(1, 40))
def test_words_of_blocks_match_split(texts, most):
    got = []
    for first, data, offsets in W.blocks(pa.array(texts, pa.string()), most):
        starts, ends, rows = W.find(data, offsets, W.NOT_SPACE)
        hashes = W.hashes(data, starts, ends)
        got += [(first + r, data[a:b].tobytes(), h) for a, b, r, h in zip(starts, ends, rows, hashes)]
    assert [(r, w) for r, w, _ in got] == [(i, w) for i, t in enumerate(texts) for w in t.encode().split()]
    assert len({h for *_, h in got}) == len({w for _, w, _ in got})


@given(st.text(alphabet="<|>endoftx \né", max_size=40))
def test_escape_is_reversible_and_hides_control_strings(text):
    assert chat.unescape(chat.escape(text)) == text
    assert chat.CONTROL not in chat.escape(text)


@given(st.text(alphabet=" \n\tabAÉéİΣ\u0301ßŉǅ<|endoftext>12'.,$&*-_`日", max_size=60))
@settings(deadline=None)
@example("Price$$$ naïve***, end.&&& rock-'n'-roll it`s x'' ***'t Été.")
@example("The lamps, naïve… A.B,c it's Don't. <|endoftext|>, <|ENDOFTEXT|>. ..,, x.. 1. É, ǅ")
def test_word_encoder_equals_the_whole_text(text):
    encoder = WordEncoder(tokenizer_path(Q.WORD_TOKENIZER))
    assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [Q.WORD_TOKENIZER, Q.BYTE_TOKENIZER, Q.PIECES])
@pytest.mark.parametrize("chunk,overlap", [(700, 16), (90, 5)])
def test_spliced_chunks_equal_the_whole_text(name, chunk, overlap):
    path = tokenizer_path(name)
    for text in ("one  two\n\n three don't é日 " * 90, "w" * 3000, ("v" * 400 + " ") * 6, " " * 2000 + "end", "a b " * 300 + "ab," * 900 + " c" * 900):
        assert len(spliced_ids(text, path, chunk, overlap)) == _library(path)[0]([text])[0]


def test_conversations_read_back(spark, folder):
    got = {r.conv_id: r for r in Q.chat_digests(Q.table(spark, folder, "conversations")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {c[0] for c in CHATS}:
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in CHATS if c == conv))
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        r = got.pop(conv)
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for *_, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert not got


def test_conversations_with_nulls_or_none(spark, null_rows, empty_folder):
    assert {r.conv_id: r.n_turns for r in Q.chat_digests(Q.table(spark, null_rows, "conversations")).collect()} == {None: 1, 1: 1}
    assert Q.chat_digests(Q.table(spark, empty_folder, "conversations")).count() == 0


def test_turns_without_a_key_stay_apart(spark):
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c"), (1, 1, "user", "d")], "conv_id long, turn int, role string, text string")
    assert sorted((r.conv_id or 0, r.n_turns) for r in Q.chat_digests(turns).collect()) == [(0, 1), (0, 1), (1, 2)]


def test_benchmark_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, "one two three"), (None, "a b c d e f g h i j k l"), ("x", "other")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "so One two THREE it is"), (2, "z b c d e f g h i j k z"), (3, "clean")], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, items).collect()}
    assert found == {1: (3, [], True), 2: (10, [], True), 3: (0, [], False)}


def test_segmentations_are_summed():
    path = tokenizer_path(Q.PIECES)
    keys, numbers, longest = language_id.vocabulary(path)
    weights = np.random.default_rng(1).random((len(keys) + 1, 2)) / 9
    words = ["▁lamps", "▁éta"]
    lengths, found = language_id.lattice(words, path)
    sums = language_id.forward(lengths, found, weights)
    fits = {(r, a, b): p for a, b, rows, pieces in found for r, p in zip(rows, pieces)}
    for row, word in enumerate(words):
        total = np.zeros(2)
        for n in range(len(word)):
            for cuts in combinations(range(1, len(word)), n):
                parts = list(zip((0, *cuts), (*cuts, len(word))))
                if all((row, a, b) in fits for a, b in parts):
                    total += np.prod([weights[fits[row, a, b]] for a, b in parts], axis=0)
        assert np.allclose(sums[len(word), row], total)


def test_no_labels_mean_no_language(spark, documents):
    model = language_id.fit(documents.where("false"), tokenizer_path(Q.PIECES))
    assert documents.select(language_id.predictions(F.col("text"), model)["lang"].alias("lang")).distinct().collect() == [("und",)]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links_connect_all_close_pairs(spark, distance):
    base = [0, 3, 1 << 63, (1 << 63) | 5, 7 << 20, 15 << 20, 1 << 20, 0xFFFF]
    prints = [x - (1 << 64) if x >> 63 else x for x in base]
    edges = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in prints * 2], "fingerprint long"), distance).collect()
    close = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    assert {(e.a, e.b) for e in edges} <= close
    roots = lambda pairs: _components(prints, pairs)
    assert roots({(e.a, e.b) for e in edges}) == roots(close)


def _components(nodes, pairs):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_flow_takes_the_cheapest_links():
    links = {(f"a{i}", f"b{j}"): int(i != j) for i in range(3) for j in range(3)}
    flow = least_cost_flow({"a0": 90, "a1": 10, "a2": 20}, {"b0": 40, "b1": 40, "b2": 40}, links)
    assert flow == {("a0", "b0"): 40, ("a1", "b1"): 10, ("a2", "b2"): 20, ("a0", "b1"): 30, ("a0", "b2"): 20}
    dear = {("a", "x"): 1, ("a", "y"): 2, ("b", "x"): 1, ("b", "y"): 9}
    assert least_cost_flow({"a": 2, "b": 2}, {"x": 2, "y": 2}, dear) == {("a", "y"): 2, ("b", "x"): 2}


@given(st.lists(st.integers(0, 3), min_size=1, max_size=3), st.integers(1, 3))
def test_the_fewest_bytes_move(totals, shards):
    """Against every way to place single bytes that fills all shards equally."""
    whole = [i for i, n in enumerate(totals) for _ in range(n)]
    capacities = [len(whole) // shards + (i < len(whole) % shards) for i in range(shards)]
    ways = (w for w in product(range(shards), repeat=len(whole)) if [w.count(j) for j in range(shards)] == capacities)
    assert len(whole) - sum(bytes_staying(totals, capacities)) == min(sum(a != b for a, b in zip(whole, w)) for w in ways)


def test_a_thousand_shards_are_balanced():
    sizes = {(s, b): 1 + (s * 37 + b * 11) % 90 + 400 * (s % 50 == 0) for s in range(1000) for b in range(20)}
    totals = [0] * 1000
    moves = block_moves(sizes, 1000)
    for block, to in moves.items():
        totals[to] += sizes[block]
    assert len(moves) == len(sizes) and max(totals) - min(totals) <= 2 * max(sizes.values())


def test_shards_may_grow_or_shrink_in_number():
    sizes = {(s, b): 10 for s in range(4) for b in range(12)}
    for shards in (1, 3, 6):
        totals = [0] * shards
        for block, to in block_moves(sizes, shards).items():
            totals[to] += sizes[block]
        assert max(totals) - min(totals) <= 10


def test_literals_are_scored_by_the_name_they_reach():
    text = "a1 = 'Zk39fjQ0xPq7'\nuser: a1\napi_key => a1\nprivateKey='${FROM_ENV_9}'\ntitle: Zk39fjQ0xPq8"
    assert [text[a:b] for a, b, kind in find_secrets(text) if kind == 3] == ["Zk39fjQ0xPq7"]
    assert find_secrets(None) == find_secrets("") == []


# The literals here are made up for the test.
@pytest.mark.parametrize("text", [
    'const apiSecret: string = "Zk39fjQ0xPq7Lm"', 'api_key: str = "Zk39fjQ0xPq7Lm"', 'f(api_key:str="Zk39fjQ0xPq7Lm")',
    'api_key: Optional[str] = "Zk39fjQ0xPq7Lm"', 'api_key: str | None = "Zk39fjQ0xPq7Lm"', 'val dbPassword: String? = "Zk39fjQ0xPq7Lm"',
    "const API_KEY: &'static str = \"Zk39fjQ0xPq7Lm\";", 'let apiKey: Swift.String = "Zk39fjQ0xPq7Lm"', 'private apiKey?: string = "Zk39fjQ0xPq7Lm"',
    'let api_key: std::string::String = "Zk39fjQ0xPq7Lm"', 'password = confirm = "Zk39fjQ0xPq7Lm"', "password=confirm='Zk39fjQ0xPq7Lm'",
    'password = """Zk39fjQ0xPq7Lm"""', "db_password: '''Zk39fjQ0xPq7Lm'''", "<password>Zk39fjQ0xPq7Lm</password>",
    '<db:apiKey type="plain">\n  Zk39fjQ0xPq7Lm\n</db:apiKey>', 'config: db_passphrase = "Zk39fjQ0xPq7Lm"', "DB_PASS=Zk39fjQ0xPq7Lm", "curl -d 'db_pass=Zk39fjQ0xPq7Lm='",
])
def test_secrets_in_declarations_are_found(text):
    found = [text[a:b].rstrip("=") for a, b, kind in find_secrets(text) if kind == 3]
    assert found == ["Zk39fjQ0xPq7Lm"]


def test_secrets_in_parts_are_found_whole():
    # Made up for the test.
    for text in ("password = 'Zk39' + 'fjQ0xPq7Lm'", "$api_key = 'Zk39' . \"fjQ0\" . 'xPq7Lm';", "k = 'Zk39' +\n  'fjQ0xPq7Lm'\npassword: k"):
        (start, end), = [(a, b) for a, b, kind in find_secrets(text) if kind == 3]
        assert "".join(c for c in text[start:end] if c.isalnum()) == "Zk39fjQ0xPq7Lm" and text[start - 1] == text[end] == "'"
    prose = 'The password = "Zk39fjQ0xPq7Lm". "Next sentence".'
    assert [prose[a:b] for a, b, kind in find_secrets(prose) if kind == 3] == ["Zk39fjQ0xPq7Lm"]
    assert not find_secrets("title = 'Zk39' + 'fjQ0xPq7Lm'\n<title>Zk39fjQ0xPq7Lm</title><password>Zk39fjQ0xPq7Lm</title>")


def test_a_type_is_no_value():
    assert not find_secrets('const title: string = "Zk39fjQ0xPq7Lm"\nfunction login(password: string) {}')


def test_redaction_keeps_the_rest(spark):
    rows = spark.createDataFrame([("x password=abcdef123456 y",), (None,), ("clean",)], "text string")
    assert [r[0] for r in rows.select(redacted(F.col("text"))).collect()] == ["x [SECRET] y", None, "clean"]


def test_few_windows_still_pack_everything(spark, documents):
    rows = pack_documents(documents, tokenizer_path(Q.WORD_TOKENIZER), length=64, open_windows=2).collect()
    assert max(r.offset + len(r.ids) // 4 for r in rows) == 64
    assert sum(len(r.ids) // 4 for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
