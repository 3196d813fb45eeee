"""Merge replay against the vocabulary's own library, and the way back to the texts."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tagwave.llm.byte_pairs import PATTERN, TextEncoder, token_bytes
from tagwave.llm.queries import BYTE_RANKS, byte_pair_round_trip
from tagwave.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="module")
def library():
    ranks = {token: rank for rank, token in token_bytes(tokenizer_path(BYTE_RANKS)).items()}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_document_has_the_librarys_ids_and_decodes_to_its_text(spark, folder, null_rows, library):
    for path in (folder, null_rows):
        rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
        ids = [np.array(library.encode_ordinary(row.text or ""), dtype="<u4") for row in rows]
        want = [(row.doc_id, len(x), hashlib.sha256(x.tobytes()).hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest())
                for row, x in zip(rows, ids, strict=True)]
        assert sorted(map(tuple, byte_pair_round_trip(spark, path).collect()), key=str) == sorted(want, key=str)


def test_random_and_very_long_words(library):
    pick = random.Random(3)
    texts = ["".join(pick.choice("aab'  \n\tsré те🙂1２.xhello") for _ in range(pick.randrange(50))) for _ in range(1500)]
    texts += ["a" * 100_000, "ab," * 30_000, "\n " * 9_000, "abcabc" * 20_000, "'s're'd'", "<|endoftext|>"]
    found = TextEncoder(tokenizer_path(BYTE_RANKS)).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode_ordinary(x) for x in texts]


def test_no_documents(spark, empty_folder):
    assert byte_pair_round_trip(spark, empty_folder).collect() == []
