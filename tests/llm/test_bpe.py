import json
import os
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    COMMON_EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm.bpe import Decoder, Encoder, decode_documents, encode_documents
from tipoff.llm.bpe_transducer import MergeTransducer

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "It's THEY'LL 'tis ''s 12345 ½ x²",
    "ΟΔΟΣ İstanbul ǅ ß ẞ é Å",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|>́",
    "a\x00b\x1c\x85​﻿  c \n\n d ",
    "ᲉꟋ a՘b ạ᷶ \U00011935\U00011930",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tools(name):
    spec = json.loads(Path(path(name)).read_text())
    return Encoder(spec), Decoder(spec), Tokenizer.from_file(path(name))


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", VOCABULARIES)
def test_edge_case_documents_match_reference_tokenizer(documents, name):
    rng, reference = random.Random(1), tools(name)[2]
    long_texts = [
        generate_text(rng, 30_000),
        generate_text(rng, 10_000).replace(" ", ""),
        "!" * 9001,
        "ha" * 4000,
    ]
    rows = [
        *enumerate(COMMON_EDGE_CASE_TEXTS + EDGE_CASE_TEXTS + long_texts),
        (None, "a"),
        (None, "a"),
    ]
    encoded_df = encode_documents(with_conflicting_columns(documents(rows)), path(name))
    decoded_df = decode_documents(encoded_df, path(name))
    for row, (_, text) in zip(decoded_df.collect(), rows, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (unpack_token_ids(row.token_ids), row.n_tokens) == (ids, len(ids))
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        assert name.startswith("word") or row.decoded == (text or "")
    assert_columns_preserved(decoded_df, replaced=("n_tokens",))


def test_empty_table_and_null_ids(documents):
    assert encode_documents(documents([]), path(VOCABULARIES[0])).collect() == []
    ids_df = documents([(None,), (b"\xff\xff\xff\xff",)], "token_ids binary")
    decoded_df = decode_documents(ids_df, path(VOCABULARIES[0]))
    assert [row.decoded for row in decoded_df.collect()] == ["", ""]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=500, database=None)
@given(st.text())
def test_encoding_matches_reference_tokenizer(name, text):
    encoder, _, reference = tools(name)
    assert (
        unpack_token_ids(b"".join(encoder.encode(text))) == reference.encode(text).ids
    )
    assert (
        unpack_token_ids(encoder.encode_utf8(text.encode()))
        == reference.encode(text).ids
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)))
def test_incremental_decoding_matches_reference_tokenizer(name, ids):
    _, decoder, reference = tools(name)
    assert "".join(decoder.decode(zip(ids))) == reference.decode(
        ids, skip_special_tokens=False
    )


def merge_in_order(symbols, merges):
    for left, right, merged_id in merges:
        merged = []
        for symbol in symbols:
            if merged and (merged[-1], symbol) == (left, right):
                merged[-1] = merged_id
            else:
                merged.append(symbol)
        symbols = merged
    return symbols


def test_streaming_merge_matches_whole_word_merge():
    rng = random.Random(2)
    for _ in range(300):
        pair_to_id = {}
        for _ in range(rng.randint(0, 14)):
            vocab_size = 3 + len(pair_to_id)
            pair_to_id.setdefault(
                (rng.randrange(vocab_size), rng.randrange(vocab_size)), vocab_size
            )
        merges = [(*pair, merged_id) for pair, merged_id in pair_to_id.items()]
        word = rng.choices(range(3), k=300)
        assert list(MergeTransducer(merges).transduce(word)) == merge_in_order(
            word, merges
        )


def test_lookahead_covers_merge_chain_where_first_token_depends_on_last_symbol():
    merges = [(a, b, 100 + a) for a, b in reversed(list(pairwise(range(20))))]
    transducer = MergeTransducer(merges)
    assert transducer.lookahead == 19
    for padding in range(45):
        word = [50] * padding + list(range(20)) + list(range(19))
        assert list(transducer.transduce(word)) == merge_in_order(word, merges)


def test_emits_tokens_before_input_is_exhausted():
    transducer = tools(VOCABULARIES[0])[0].transducer
    symbols = iter([65] * 1_000_000)
    next(transducer.transduce(symbols))
    assert 1_000_000 - len(list(symbols)) == 2 * transducer.lookahead + 1


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError):
        MergeTransducer([(2, 0, 3), (0, 1, 2)])
