"""Test byte pair encoding against tiktoken and verify encode/decode round trips."""

import os
import unicodedata
from base64 import b64decode
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm import jobs
from muster.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, make_dataframe, read_table, rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return reference_encoder(
        {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_standard_tokenizer()


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text() | st.text("ab '\n\tsté1.")))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    texts = [
        "".join(char for char in text if unicodedata.category(char) != "Cn")
        for text in texts
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_assigned_code_points(tokenizer, expected_ids):
    assigned = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    text = "".join(f"a{char}'s {char}  {char}." for char in assigned)
    assert tokenizer.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_merges_match_tiktoken_across_piece_lengths(tokenizer, expected_ids):
    rng = Random(0)
    lengths = [*range(1, 70), 255, 256, 257, 511, 512, 513, 20_000]
    alphabets = ["a", " ", "ab", "etaoinshr", "é漢", "=-"]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for n in lengths for alphabet in alphabets
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_ties_merge_leftmost_and_unreachable_tokens_match_only_whole_pieces():
    ranks = BYTE_RANKS | {b"aa": 256, b"xyz": 257}
    encoded = Tokenizer(ranks).encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist()
    assert encoded == [[256, 97], [257], list(b"xyzx")]
    assert encoded == list(map(reference_encoder(ranks), ["aaa", "xyz", "xyzx"]))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer({b"a": 0})


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=["token_ids", "decoded"])
    result = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    texts = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, expected_ids(text), len(expected_ids(text)), text.encode())
        for doc_id, text in texts
    ]
    assert_same_rows(
        rows(result.select("doc_id", "token_ids", "n_tokens", "decoded")), expected
    )
    assert rows(encode_texts(docs.limit(0), tokenizer)) == []


def test_null_and_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [None], [-1], [64, 10**6], [], [64]]
    decoded = decode_tokens(
        make_dataframe(spark, "token_ids array<int>", zip(id_lists)), tokenizer
    )
    assert [row[1] for row in rows(decoded)] == [None, None, None, None, b"", b"a"]


def test_token_digests_job_matches_tiktoken(spark, sample_source, expected_ids):
    expected = []
    for doc_id, text, *_ in read_table(sample_source, "documents"):
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(rows(jobs.token_digests(spark, sample_source)), expected)
