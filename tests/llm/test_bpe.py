"""Test that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import base64
import hashlib
import itertools
import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from slotflow.llm.bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN, RankQueue, Tokenizer
from slotflow.llm.jobs import bpe_round_trip
from slotflow.operators.frames import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_rows, make_texts_df


def _load_ranks(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _assert_matches_tiktoken(
    spark, ranks: dict[bytes, int], texts: list[str | None]
) -> None:
    tokenizer = Tokenizer(ranks)
    reference = _make_tiktoken_encoding(ranks)
    encoded_df = make_texts_df(spark, list(enumerate(texts))).select(
        "text", tokenizer.encode("text").alias("ids")
    )
    rows = (
        encoded_df.withColumn("decoded", tokenizer.decode("ids")).toArrow().to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == reference.encode_ordinary(row["text"] or ""), repr(
            row["text"]
        )[:80]
        assert row["decoded"] == (row["text"] or "").encode()


def test_sample_documents_round_trip(spark, sample_dir):
    reference = _make_tiktoken_encoding(_load_ranks(DEFAULT_RANK_FILE))
    expected = []
    for doc in read_rows(sample_dir):
        ids = reference.encode_ordinary(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows_equal(bpe_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_matches_tiktoken_on_edge_cases_and_long_pre_tokens(spark, name):
    char_class_text = "".join(
        f"a{char}{char} {char}1  {char}\n" for char in map(chr, range(0x800))
    )
    long_pre_tokens = [
        "a" * 20_001,
        " " * 5_000 + "x",
        "=" * 9_999,
        generate_text(4_000, 1).replace(" ", ""),
    ]
    _assert_matches_tiktoken(
        spark,
        _load_ranks(name),
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "I'd'VE 'll",
            char_class_text,
            *long_pre_tokens,
        ],
    )


@pytest.mark.parametrize("seed", range(4))
def test_matches_tiktoken_when_tokens_rank_before_their_subtokens(spark, seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for length in range(2, 6)
        for token in itertools.product(b"ab", repeat=length)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(multibyte_tokens, 40)
    texts = [
        "".join(rng.choices("ab", (3, 1), k=rng.randint(1, 40))) for _ in range(400)
    ]
    _assert_matches_tiktoken(
        spark, {token: 997 * rank for rank, token in enumerate(tokens)}, texts
    )


def test_rank_queue_pops_in_order_across_levels():
    queue = RankQueue(300_000)
    ranks = np.array([299_999, 64, 0, 4096, 63, 64, 262_144])
    queue.push(ranks, np.arange(len(ranks)))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in sorted(positions)]
    assert popped == sorted(zip(ranks, range(len(ranks)), strict=True))


def test_handles_invalid_ids_and_empty_input_and_rejects_incomplete_vocabulary(spark):
    tokenizer = Tokenizer({bytes([value]): value for value in range(256)})
    ids_df = create_local_df(
        spark,
        [([104, 105],), ([],), (None,), ([256],), ([-1],), ([None],)],
        "ids array<int>",
    )
    assert_rows_equal(
        ids_df.select(tokenizer.decode("ids")), [(b"hi",), (b"",), *[(None,)] * 4]
    )
    assert make_texts_df(spark, []).select(tokenizer.encode("text")).collect() == []
    assert make_texts_df(spark, [(1, None)]).select(
        tokenizer.round_trip("text")
    ).first()[0] == ([], b"")
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
