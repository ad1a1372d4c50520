import random
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as messages

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tillcast.llm import max_plus, queries
from tillcast.llm.piece_model import get_default_model_path
from tillcast.llm.tokenizing import decode, encode


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_default_model_path())


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """Write a synthetic unigram model with random scores, no byte fallback and whitespace collapsing enabled."""
    proto = messages.ModelProto()
    rng = random.Random(0)
    proto.trainer_spec.model_type = messages.TrainerSpec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    words = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("abé", repeat=size)
    ]
    for piece in [
        "▁",
        *words[:12],
        *rng.sample(words[12:], 40),
        *("▁" + word for word in words[:6]),
    ]:
        proto.pieces.add(piece=piece, score=-rng.randrange(256, 2048) / 256)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


@pytest.mark.parametrize("chunk_bytes", [301, 2**14])
def test_token_ids_match_sentencepiece_regardless_of_chunk_boundaries(
    documents, with_clashing_columns, library, chunk_bytes
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 8000),
        "internationalization" * 90,
        *(pattern * 1501 for pattern in ["a", " ", "=", "-", "😀", "ab"]),
        "".join(rng.choices("etaoinsr", k=3000)),
        "".join(
            rng.choices(
                ["the", " ", "  ", "\n", "ing", "日本", "𝔘", "▁", "<s>", "12", "."],
                k=6000,
            )
        ),
    ]
    rows_by_id = collect_by_id(
        decode(encode(with_clashing_columns(documents(texts)), chunk_bytes=chunk_bytes))
    )
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id]["token_ids"] == (
            None if text is None else library.encode(text)
        )
        assert rows_by_id[doc_id]["text"] == (text and text.replace("▁", " "))


def test_unigram_encoding_finds_optimal_segmentation(documents, unigram_path):
    processor = SentencePieceProcessor(model_file=unigram_path)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(alphabet, k=900))
        for alphabet in ("abé", "aabbé  ", "ab é??")
    ]
    texts += ["?" * 99, " " * 99, "a b"]
    rows_by_id = collect_by_id(
        decode(encode(documents(texts), unigram_path, chunk_bytes=53), unigram_path)
    )
    for doc_id, text in enumerate(texts):
        token_ids = rows_by_id[doc_id]["token_ids"]
        expected = processor.encode(text)
        assert sum(map(processor.get_score, token_ids)) == sum(
            map(processor.get_score, expected)
        )
        assert rows_by_id[doc_id]["text"] == processor.decode(expected)


def test_max_plus_scan_matches_brute_force():
    rng = np.random.default_rng(0)
    for num_chunks in range(1, 8):
        state_counts = [1, *rng.integers(1, 4, num_chunks - 1), 1]
        matrices = [
            rng.normal(size=shape) for shape in zip(state_counts, state_counts[1:])
        ]
        score_path = lambda states: sum(
            matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:])
        )
        assert max_plus.find_best_states(matrices) == list(
            max(product(*map(range, state_counts)), key=score_path)
        )


def test_encode_preserves_duplicate_rows_and_null_ids(documents, library):
    texts = [generate_text(1, 200)] * 4 + [generate_text(2, 200), "short", "short"]
    ids = [1, 1, None, None, 1, 2, 2]
    rows = encode(documents(texts, ids), chunk_bytes=400).collect()
    expected = [(str(doc_id), library.encode(text)) for doc_id, text in zip(ids, texts)]
    assert sorted((str(row.doc_id), row.token_ids) for row in rows) == sorted(expected)


def test_decode_handles_special_tokens_invalid_utf8_and_out_of_range_ids(
    spark, library
):
    sequences = [
        [1, 300, 2],
        [0],
        [3 + 0xE2, 400],
        [3 + 0x20, 400],
        [],
        [400, 10**6, None, -1],
    ]
    decoded_df = decode(
        spark.createDataFrame(enumerate(sequences), "doc_id long, token_ids array<int>")
    )
    expected = [
        library.decode(token_ids) for token_ids in [*sequences[:-1], [400, 0, 0, 0]]
    ]
    assert [
        row["text"] for _, row in sorted(collect_by_id(decoded_df).items())
    ] == expected


def test_empty_input_returns_no_rows(documents):
    assert decode(encode(documents([]))).collect() == []


def test_sample_documents_round_trip(spark, corpus_dir, sample, library):
    rows_by_id = collect_by_id(queries.sentencepiece_round_trip(spark, corpus_dir))
    for doc in sample("documents"):
        token_ids = library.encode(doc["text"])
        assert list(rows_by_id[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(token_ids),
            token_ids,
            True,
        ]
