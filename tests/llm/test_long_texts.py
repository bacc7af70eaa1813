"""Tests that texts larger than a task's processing slice (SLICE_BYTES) are not truncated."""

import pytest
from sentencepiece import SentencePieceProcessor

from goldpan.llm.decontamination import Decontaminator
from goldpan.llm.html_extraction import extract_main_text
from goldpan.llm.kernels.words import SLICE_BYTES
from goldpan.llm.language_id import LanguageIdentifier
from goldpan.llm.line_dedup import remove_repeated_runs
from goldpan.llm.lm_scoring import InterpolatedModel
from goldpan.llm.secret_scan import find_secrets
from goldpan.llm.sentence_pieces import PieceCodec
from goldpan.llm.simhash import SimHash
from goldpan.llm.tables import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from goldpan.llm.token_counts import count_tokens
from tests.llm.support import HUGE_TEXT, LONG_TEXT, documents
from tests.llm.test_packing import reference_encoder
from tests.llm.test_simhash import reference_simhash, signed
from tests.support import assert_rows, table

# Dummy password for testing, not a real credential.
ENDING = "and these ten words are the very last of all: password=madeup"
TEXT = f"{HUGE_TEXT}\n{ENDING}"


@pytest.fixture(scope="module")
def docs(spark):
    assert len(HUGE_TEXT) > SLICE_BYTES
    return documents(spark, [(1, TEXT)])


def test_main_text_extraction(spark):
    pages = table(
        spark,
        [(1, None, f"<nav>no</nav><article><p>{TEXT}")],
        "page_id long, url string, html string",
    )
    assert_rows(extract_main_text(pages), [(1, None, " ".join(TEXT.split()))])


def test_lm_scoring(docs):
    assert_rows(
        InterpolatedModel(docs, order=2).scores().select("n_known"),
        [(len(TEXT.split()) + 1,)],
    )


def test_line_deduplication(spark):
    numbered_text = "\n".join(
        f"{i} {line}" for i, line in enumerate(HUGE_TEXT.splitlines())
    )
    docs = documents(spark, [(0, ENDING), (1, f"{numbered_text}\n{ENDING}")])
    assert_rows(remove_repeated_runs(docs), [(0, ENDING), (1, numbered_text)])


def test_decontamination(spark, docs):
    overlaps = Decontaminator(
        table(spark, [(7, ENDING)], "item_id long, text string")
    ).find(docs)
    assert_rows(overlaps.select("n_hit", "item_ids"), [(12, [7])])


def test_secret_scan(docs):
    assert_rows(find_secrets(docs).selectExpr("spans.end"), [([len(TEXT)],)])


def test_sentencepiece_round_trip(docs):
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )
    encoded = (
        PieceCodec.load(get_tokenizer_path(PIECE_MODEL))
        .round_trip(docs)
        .selectExpr("size(ids)", "decoded")
    )
    one_copy_len, two_copy_len = (
        len(reference_tokenizer.encode("\n".join([*[LONG_TEXT] * copies, ENDING])))
        for copies in (1, 2)
    )
    assert_rows(
        encoded,
        [
            (
                one_copy_len
                + (two_copy_len - one_copy_len) * (HUGE_TEXT.count(LONG_TEXT) - 1),
                TEXT,
            )
        ],
    )


def test_simhash(docs):
    assert_rows(
        SimHash().groups(docs).select("fingerprint"),
        [(signed(reference_simhash(TEXT)),)],
    )


def test_language_identification(spark):
    labeled = table(
        spark,
        [(1, "the thing", "aa"), (2, "über schön", "bb")],
        "doc_id long, text string, lang string",
    )
    padded_docs = documents(spark, [(1, "the" + " " * SLICE_BYTES + "über schön")])
    assert (
        LanguageIdentifier.fit(labeled, get_tokenizer_path(PIECE_MODEL))
        .predict(padded_docs)
        .first()
        .lang_pred
        == "bb"
    )


def test_token_counts(docs, tmp_path):
    tokens_per_copy, ending_tokens = map(
        len, map(reference_encoder(WORD_TOKENIZER), (LONG_TEXT, ENDING))
    )
    expected = (
        1,
        len(TEXT),
        tokens_per_copy * HUGE_TEXT.count(LONG_TEXT) + ending_tokens,
    )
    assert_rows(
        count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER), str(tmp_path)),
        [expected],
    )
