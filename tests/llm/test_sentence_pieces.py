import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from goldpan.llm.kernels.pieces import Decoder
from goldpan.llm.sentence_pieces import PieceCodec, read_vocabulary
from goldpan.llm.tables import PIECE_MODEL, get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, get_executed_plan, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def test_token_ids_and_decoded_text_match_sentencepiece(spark, library):
    rng = random.Random(2)
    fragments = [" ", " " * 7, " " * 17, "\n", "▁", "aa", "=", "-", "𐍈", "�"] * 300
    fragments += [library.id_to_piece(rng.randrange(32_000)) for _ in range(3000)]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for i in range(2000)
    ]
    rows += [(5000 + n, " " * n + suffix) for n in range(70) for suffix in ("", "the")]
    result_df = PieceCodec.load(get_tokenizer_path(PIECE_MODEL)).round_trip(
        with_conflicting_columns(documents(spark, rows))
    )
    encoded = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    expected = [(doc_id, ids, library.decode(ids), "mine") for doc_id, ids in encoded]
    assert_rows(result_df.select("doc_id", "ids", "decoded", "key"), expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_packed_ids_decode_to_original_text(spark, library):
    codec = PieceCodec.load(
        get_tokenizer_path(PIECE_MODEL), add_begin=False, add_end=False, packed=True
    )
    rows = [(1, " Two  spaces\nand 😀"), (2, "")]
    packed = [
        b"".join(struct.pack("<I", token_id) for token_id in library.encode(text))
        for _, text in rows
    ]
    expected = [(*row, ids, row[1]) for row, ids in zip(rows, packed)]
    assert_rows(codec.decode(codec.encode(documents(spark, rows))), expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(3)
    candidate_ids = [0, 1, 2, 35, 259, 28705, 272] * 40 + list(range(131, 259))
    sequences = [
        rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(2000)
    ] + [None, [272, None, 272]]
    decoded_df = PieceCodec.load(get_tokenizer_path(PIECE_MODEL)).decode(
        table(spark, zip(sequences), "ids array<long>")
    )
    assert_rows(
        decoded_df,
        [
            (
                ids,
                library.decode(
                    [token_id for token_id in ids or [] if token_id is not None]
                ),
            )
            for ids in sequences
        ],
    )


def test_decoder_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="from 0 to 31999"):
        Decoder(read_vocabulary(get_tokenizer_path(PIECE_MODEL)))(pa.array([[32_000]]))


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        PieceCodec.load(get_tokenizer_path(PIECE_MODEL)).round_trip(
            documents(spark, [])
        ),
        [],
    )
