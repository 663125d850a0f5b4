"""Test that BPE merge replay matches tiktoken and that decoding round-trips exactly."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from brewtally.llm import bpe, queries
from brewtally.llm.merge_replay import Vocabulary, replay_merges
from tests.building import make_dataframe
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def load_ranks(filename):
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(
    scope="module", params=[queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def ranks(request):
    return load_ranks(request.param)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def encode_word(ranks):
    return tiktoken_encoder(ranks, r"(?s).+")


@settings(max_examples=200, deadline=None, database=None)
@given(
    words=st.lists(st.text(min_size=1) | st.text("aan e.-=0", min_size=1, max_size=70))
)
def test_replay_merges_matches_tiktoken(vocabulary, encode_word, words):
    tokens, lengths = replay_merges(vocabulary, [word.encode() for word in words])
    assert tokens.tolist() == [token for word in words for token in encode_word(word)]
    assert lengths.tolist() == [len(encode_word(word)) for word in words]


def test_replay_merges_reproduces_every_vocabulary_token(ranks, vocabulary):
    non_empty = {token: rank for token, rank in ranks.items() if token}
    assert np.array_equal(
        replay_merges(vocabulary, list(non_empty))[0], list(non_empty.values())
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, ranks, vocabulary, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>  12½\n\n ",
        random_text(random.Random(1), 3000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encode = tiktoken_encoder(ranks)

    def maybe_pack(ids):
        return struct.pack(f"<{len(ids)}I", *ids) if packed else ids

    docs = documents(spark, rows)
    encoded = bpe.encode_texts(
        docs, vocabulary, keep=docs.columns, packed=packed, block_bytes=999
    )
    expected = [
        (doc_id, len(ids), maybe_pack(ids))
        for doc_id, text in rows
        for ids in [encode(text or "")]
    ]
    assert_rows(encoded, "doc_id n_tokens token_ids", expected)
    decoded = bpe.decode_tokens(encoded, vocabulary)
    assert_rows(decoded, "", [(doc_id, (text or "").encode()) for doc_id, text in rows])


def test_decode_handles_nulls_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})

    def decode(data_type, *values):
        df = make_dataframe(
            spark, f"doc_id long, token_ids {data_type}", enumerate(values)
        ).coalesce(1)
        return to_sorted_tuples(bpe.decode_tokens(df, vocabulary))

    assert decode("array<int>", None, [65]) == [(0, b""), (1, b"A")]
    assert decode("binary", None, b"A\0\0\0") == [(0, b""), (1, b"A")]
    assert bpe.encode_texts(documents(spark, []), vocabulary).isEmpty()
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode("array<int>", [256])


def test_sample_digests_match_tiktoken(spark, sample):
    source = sample("sf0.01")
    encode = tiktoken_encoder(load_ranks(queries.RANK_FILE))

    def compute_digests(text):
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    texts = to_sorted_tuples(
        queries.read_table(spark, source, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts]
    assert_rows(queries.document_token_digests(spark, source), "", expected)
