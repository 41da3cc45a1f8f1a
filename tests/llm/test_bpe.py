import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from prodrome.llm import queries
from prodrome.llm.bpe import Vocabulary, encode
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    read_sample_rows,
)

EDGE_CASE_TEXTS = [
    "I'm sure they'll say it's Bob'S 'd''re",
    "two  spaces,   three\n\n\nlines \n and a trailing one ",
    "no-break\xa0space, em\u2003space\u2028 \x85next \x1c\x1f separators \ufeffmark",
    "日本語のテキスト、한국어, русский, عربى, हिन्दी ½ ² Ⅷ ٣",
    "👨\u200d👩\u200d👧 🏳️\u200d🌈 e\u0301 <|endoftext|>",
    "letters newer than Java 17: \U00031350's \u0870't, and a digit: \U00016ac0're",
    "aaaaaaa " + "a" * 511 + " " + "a" * 513 + " " + "ab" * 20_000,
    "#" * 3000 + " " * 3000 + "1234567890" * 300,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)


def make_tiktoken_encoder(vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab 's\n\t1.é語😀", k=60)) for _ in range(100)]
    rows = [*enumerate(EDGE_CASE_TEXTS + random_texts), *make_edge_case_rows()]
    encoded = encode(make_corpus_df(spark, rows), vocabulary, frequent_words=500)
    actual = encoded.select(
        "doc_id", "ids", vocabulary.decode(F.col("ids")).alias("decoded")
    ).collect()
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, tiktoken_encode(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(
        ((row.doc_id, row.ids, bytes(row.decoded)) for row in actual), key=str
    ) == sorted(expected, key=str)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(spark, pattern):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_vocab = Vocabulary({bytes([byte]): byte for byte in range(256)}, pattern)
    ((matched,),) = (
        make_corpus_df(spark, [(1, text)])
        .select(F.array_join(byte_vocab.split(F.col("text")), ""))
        .collect()
    )
    assert not set(matched) ^ set(
        bytes(make_tiktoken_encoder(byte_vocab)(text)).decode()
    )


def test_ties_merge_leftmost_and_in_vocabulary_words_skip_merging(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"bc": 257,
        b"ab": 258,
        b"xyz": 259,
    }
    encoded = encode(
        make_corpus_df(spark, list(enumerate(["aaa", "abc", "xyz", "xyzz"]))),
        Vocabulary(ranks),
        frequent_words=0,
    )
    assert dict(encoded.collect()) == {
        0: [256, 97],
        1: [97, 257],
        2: [259],
        3: [120, 121, 122, 122],
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_merges_match_tiktoken_for_arbitrary_rank_order(spark, ansi):
    rng = random.Random(1)
    random_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(120)
    )
    vocabulary = Vocabulary(
        {
            token: rank
            for rank, token in enumerate(
                [*random_tokens, *(bytes([b]) for b in range(256))]
            )
        }
    )
    words = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(500)] + [
        t.decode() for t in random_tokens
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    actual = make_corpus_df(session, list(enumerate(words))).select(
        "text", vocabulary.encode_word(F.col("text")).alias("ids")
    )
    assert dict(actual.collect()) == dict(
        zip(words, map(make_tiktoken_encoder(vocabulary), words))
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_empty_corpus(spark):
    assert (
        encode(
            make_corpus_df(spark, []),
            Vocabulary({bytes([byte]): byte for byte in range(256)}),
        ).collect()
        == []
    )


def test_query_digests_match_tiktoken(spark, small_data, vocabulary):
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in read_sample_rows(small_data):
        ids = tiktoken_encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result = queries.token_round_trip(spark, small_data)
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert len(get_physical_plan(result)) < 50_000
