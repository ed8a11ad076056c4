"""Tests that token IDs, offsets and decoded text match the sentencepiece library."""

from __future__ import annotations

import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, get_query_plan
from tidelake.llm.piece_model import DEFAULT_MODEL, read_model
from tidelake.llm.tokenization import decode, encode, encode_and_decode

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)

# Characters that normalization expands, composes, deletes or turns into spaces.
FRAGMENTS = [
    *"ab The  \t\n\r.,1é漢🙂\x00\x01▁ 　​﻿ﬁ①㍿ｶﾞ½΅̣ﷺ",
    *("é", "각", " the", "<s>", "<0x41>", " " * 19),
]


def with_character_map(rule_name: str, remove_extra_whitespaces: bool) -> bytes:
    """Return the serialized model with another normalizer spec appended as protobuf field 3."""
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=remove_extra_whitespaces,
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14]
    )
    return MODEL_FILE.read_bytes() + b"\x1a" + length_varint + spec


@pytest.fixture(scope="module", params=[None, ("nfkc", False), ("nmt_nfkc_cf", True)])
def models(request, tmp_path_factory):
    """Load the same model file with both `read_model` and sentencepiece."""
    path = MODEL_FILE
    if request.param:
        path = tmp_path_factory.mktemp("model") / "pieces.model"
        path.write_bytes(with_character_map(*request.param))
    return read_model(path), sentencepiece.SentencePieceProcessor(model_file=str(path))


def test_ids_offsets_and_round_trip_match_sentencepiece(spark, models):
    model, reference = models
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, generate_text(rng, 90_000), "x" * 20_000]),
        *EDGE_CASE_ROWS,
    ]

    result_df = decode(encode(documents(spark, rows), model), model)

    assert "Exchange" not in get_query_plan(result_df)
    actual = result_df.collect()
    assert encode_and_decode(documents(spark, rows), model).collect() == actual
    assert len(actual) == len(rows) and {row["a.b"] for row in actual} == {"extra"}
    for row in actual:
        expected = reference.encode(
            (row.text or "").encode(), return_type="offset_mapping"
        )
        assert row.ids == expected["ids"], row.text
        assert list(pairwise(row.offsets)) == expected["offsets"], row.text
        assert row.decoded == reference.decode(row.ids)


def test_decoding_random_ids_matches_sentencepiece(spark, models):
    model, reference = models
    rng = random.Random(2)
    oversampled_ids = [
        0,
        1,
        2,
        reference.piece_to_id("▁"),
        *range(3 + 0x20, 3 + 0x22),
        259,
        261,
    ] * 20
    id_lists = [
        rng.choices([*oversampled_ids, *range(600)], k=rng.randint(1, 8))
        for _ in range(2000)
    ]
    actual = decode(create_df(spark, "ids array<int>", zip(id_lists)), model).collect()
    assert [row.decoded for row in actual] == [
        reference.decode(row.ids) for row in actual
    ]


def test_decode_handles_null_and_out_of_range_ids(spark):
    ids_df = create_df(spark, "ids array<int>", zip([None, [], [None], [-1, 10**6]]))
    actual = [row.decoded for row in decode(ids_df, read_model()).collect()]
    assert actual == ["", "", " ⁇ ", " ⁇  ⁇ "]


def test_invalid_utf8_is_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    model = read_model()
    assert decode(encode(docs_df, model), model).select("decoded").first()[0] == "a�b"


def test_read_model_rejects_non_bpe_model(tmp_path):
    unigram_trainer = b"\x12\x02\x18\x01"
    (tmp_path / "model").write_bytes(MODEL_FILE.read_bytes() + unigram_trainer)
    with pytest.raises(ValueError, match="other than BPE"):
        read_model(tmp_path / "model")
