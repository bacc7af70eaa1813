"""Tests for sequence packing: comparison with naive first-fit, and round trips back to the tokenizer's ids."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from goldpan.llm.kernels.bins import first_fit_decreasing, pack_documents
from goldpan.llm.kernels.encoding import TokenEncoder
from goldpan.llm.kernels.words import sizes_to_offsets
from goldpan.llm.packing import SequencePacker
from goldpan.llm.tables import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from tests.brute_force import group_by_key
from tests.llm.support import (
    HUGE_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)


def reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_contiguous(pieces, max_length):
    for spans in group_by_key(
        (piece.sequence_id, (piece.offset, piece.length)) for piece in pieces
    ).values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == sizes_to_offsets(lengths)[:-1].tolist()
            and sum(lengths) <= max_length
            and min(lengths) > 0
        )


def assert_tokens_packed_once(pieces, rows, encode):
    expected = [(doc_id, [*encode(text or ""), 1]) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in expected
        for entry in enumerate(ids)
    )
    packed = [
        (piece, enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start))
        for piece in pieces
    ]
    assert (
        Counter(
            (piece[0], piece[4], *entry)
            for piece, entries in packed
            for entry in entries
        )
        == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_first_fit_decreasing_matches_naive_implementation(seed):
    sizes = np.random.default_rng(seed).integers(1, 21, seed * 9)
    remaining_capacity = [20] * len(sizes)
    expected = [None] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda piece: -sizes[piece]):
        expected[piece] = next(
            bin_id
            for bin_id, capacity in enumerate(remaining_capacity)
            if capacity >= sizes[piece]
        )
        remaining_capacity[expected[piece]] -= sizes[piece]
    assert first_fit_decreasing(sizes, 20).tolist() == expected


def test_batched_word_encoding_matches_reference_tokenizer():
    rng = random.Random(0)
    symbols = [
        *map(chr, range(0x180)),
        "'s",
        "'ll",
        "J\u030c",
        "<|endoftext|>",
        "Σ",
        "語",
    ]
    alphabets = [
        symbols,
        "ab",
        "aeinrst ",
        "aA.!1 ",
        "éÉßÿ×ñ, ",
        [*map(chr, range(32, 127))],
        ["the", "ing", "ha", " "],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60)))
        for alphabet in alphabets
        for _ in range(600)
    ]
    texts += [
        f"{symbol} a{symbol} {symbol}b {symbol}{symbol} 1{symbol}."
        for symbol in symbols
    ]
    encoder = TokenEncoder(
        "tokenizers",
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_bytes(),
        by_words=True,
    )
    encode = reference_encoder(WORD_TOKENIZER)
    for batch in (texts, [""], ["a"], ["語"]):
        ids, counts = encoder(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == list(map(encode, batch))


def test_splits_documents_only_to_meet_padding_limit():
    doc_offsets = sizes_to_offsets([51] * 400)
    assert np.array_equal(pack_documents(doc_offsets, 100, 0.5).bounds, doc_offsets)
    layout = pack_documents(doc_offsets, 100, 0.02)
    sequence_lengths = np.bincount(layout.sequence, np.diff(layout.bounds))
    assert (
        len(sequence_lengths) == 208
        and sequence_lengths.max() <= 100
        and set(doc_offsets) <= set(layout.bounds)
    )
    assert pack_documents(sizes_to_offsets([250, 50, 100]), 100, 0).bounds.tolist() == [
        0,
        100,
        200,
        250,
        300,
        400,
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, PIECE_MODEL, "byte_bpe_50k.json"])
def test_packs_each_token_once_including_edge_case_rows(spark, name):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, random_text(rng, rng.randrange(60))) for n in range(200)),
    ]
    packer = SequencePacker(get_tokenizer_path(name), length=64, group_bytes=20_000)
    pieces = packer.pieces(with_conflicting_columns(documents(spark, rows))).collect()
    assert_contiguous(pieces, 64)
    assert_tokens_packed_once(pieces, rows, reference_encoder(name))
    assert sum(piece.length for piece in pieces) > 0.99 * 64 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_sequences_concatenate_and_pad_pieces_regardless_of_partitioning(spark):
    rng = random.Random(2)
    docs = documents(
        spark, [(n, random_text(rng, rng.randrange(12))) for n in range(150)]
    )
    packer = SequencePacker(
        get_tokenizer_path(WORD_TOKENIZER), length=24, max_padding=0.3, group_bytes=400
    )
    expected = {}
    for piece in packer.pieces(docs.repartition(5)).orderBy("offset").collect():
        ids, spans = expected.setdefault(piece.sequence_id, ([], []))
        ids += np.frombuffer(piece.ids, "<u4").tolist()
        spans.append(piece[:3])
    sequences = packer.sequences(docs.coalesce(1), pad_id=-1).collect()
    assert {
        row.sequence_id: (row.ids[: row.n_tokens], row.pieces) for row in sequences
    } == expected
    is_power_of_two = {n: n in (1, 2, 4, 8, 16) for n in range(25)}
    assert all(
        row.ids[row.n_tokens :]
        == [-1] * (24 - row.n_tokens) * (not is_power_of_two[row[1]])
        for row in sequences
    )
    assert {is_power_of_two[row.n_tokens] for row in sequences} == {False, True}


@pytest.mark.parametrize("copy", [(None, None), (7, "the same text")])
def test_heavily_duplicated_row_does_not_skew_groups(spark, copy):
    rows = [copy] * 9000 + [(n, f"text {n}") for n in range(1000)]
    pieces = (
        SequencePacker(get_tokenizer_path(WORD_TOKENIZER), group_bytes=40_000)
        .pieces(documents(spark, rows))
        .collect()
    )
    assert_tokens_packed_once(pieces, rows, reference_encoder(WORD_TOKENIZER))
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 800


def test_packs_text_larger_than_group_size(spark):
    pieces = SequencePacker(get_tokenizer_path(WORD_TOKENIZER)).pieces(
        documents(spark, [(1, HUGE_TEXT), (2, "a")])
    )
    encode = reference_encoder(WORD_TOKENIZER)
    lines = HUGE_TEXT.splitlines()
    encoded = {line: np.array(encode(line), "<u4").tobytes() for line in set(lines)}
    packed = b"".join(
        piece.ids for piece in pieces.filter("doc_id = 1").orderBy("start").collect()
    )
    assert packed == b"".join(map(encoded.get, lines)) + b"\x01\0\0\0"


def test_empty_table_and_invalid_length(spark):
    packer = SequencePacker(get_tokenizer_path(WORD_TOKENIZER))
    assert (
        packer.pieces(documents(spark, [])).isEmpty()
        and packer.sequences(documents(spark, [])).isEmpty()
    )
    with pytest.raises(ValueError):
        SequencePacker(packer.tokenizer_path, length=0)
