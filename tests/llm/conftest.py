"""A folder of small tables with odd rows: nulls, empty and long texts, ties, repeats and extra columns.

All texts, chats and credentials here are made up for the tests.
"""

import random

import pytest

WORDS = "river stone lamp Öl über naïve cloud of the and to a in table 42 x=1 | # green ñandú quick".split()
SECRET = "tok3nV4lueAbc99"


def passage(seed: int, n: int, sep: str = " ") -> str:
    pick = random.Random(seed)
    return sep.join(pick.choice(WORDS) + pick.choice(["", "", "s", "er", str(pick.randrange(9))]) for _ in range(n))


BENCHMARK = [("b1", passage(900, 30)), ("b2", passage(901, 14)), ("b3", "Short Item here"), ("b4", None), ("b5", ""), ("b2", passage(902, 11)), (None, passage(903, 12))]


def texts() -> list:
    """Text, lang, source."""
    shared, line = passage(1, 60), "Home | About us | Contact page 12"
    rows = [(passage(i, 25 + i % 40), ["en", "de", None][i % 3], f"host{i % 3}") for i in range(10, 60)]
    rows += [(f"{line.replace('12', str(i))}\n{passage(i, 3)}\n{passage(i + 500, 22 if i % 2 else 1)}", "en", "framed") for i in range(200, 230)]
    rows += [(None, None, None), ("", "en", "a"), ("  \n\t ", "", "a"), ("1234 !!", "en", None), ("é", "fr", "a"), ("the", "en", "a")]
    rows += [(passage(3, 40) + " " + shared + " " + passage(i, 30), "en", "a") for i in range(300, 306)]
    rows += [(shared, "en", "a")] * 4 + [(shared.upper(), "en", "a"), (shared + " extra", "en", "a")]
    rows += [("so it goes " * 60, "en", "a"), (passage(7, 5000), "de", "b"), ("y" * 9000, "en", "b"), ("q w\x0be r\x0ct  u　v\r\n" * 9, "en", "b")]
    rows += [(passage(20, 9) + " " + BENCHMARK[0][1][7:].upper() + " tail", "en", "a"), ("See SHORT item HERE; " + BENCHMARK[1][1], "en", "a")]
    rows += [(f'password = "{SECRET}" and AKIA{"Q7" * 8} plus {"0badc0de" * 3}\nk := {SECRET}\ndb_secret: k <|endoftext|>', "en", "a")]
    return rows


def document_rows() -> list[tuple]:
    return [(i * 7 - 20, text, lang, source, len(text or ""), "extra", i, i) for i, (text, lang, source) in enumerate(texts())]


CHATS = [
    (1, 1, "assistant", "Hi <|endoftext|> there <|| x "), (1, 0, "user", "Hello\n"), (1, 2, "user", None), (1, 3, "assistant", "<"),
    (2, 0, "assistant", "Ünï 🙂 \n\n"), (2, 1, "assistant", "|endoftext|> again"), (3, 0, None, ""), (4, None, "user", "x"), (4, None, "user", "x"),
    (5, 0, "system", "a"), (5, 0, "assistant", "tie"), (None, 0, "assistant", "no key"),
]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, print string, start long, edges int"


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(document_rows(), DOCUMENTS)


@pytest.fixture(scope="session")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents.repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(CHATS, "conv_id long, turn int, role string, text string").write.parquet(f"{path}/conversations.parquet")
    return path


@pytest.fixture(scope="session")
def empty_folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    documents.limit(0).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "conv_id long, turn int, role string, text string").write.parquet(f"{path}/conversations.parquet")
    return path


@pytest.fixture(scope="session")
def null_rows(spark, documents, tmp_path_factory):
    """The documents with rows added that have no id, and rows that repeat one."""
    path = str(tmp_path_factory.mktemp("nulls"))
    extra = [(None, text, None, None, None, None, None, None) for text in (None, "", passage(1, 60), "só it goes " * 30)]
    again = spark.createDataFrame(extra + [(None,) * 8] + document_rows()[50:60] * 2, DOCUMENTS)
    documents.union(again).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(None,) * 4, (1, None, None, None)], "conv_id long, turn int, role string, text string").write.parquet(f"{path}/conversations.parquet")
    return path
