import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from goldpan.llm.tables import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from goldpan.llm.token_counts import CACHE_SCHEMA, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows


def reference_token_counts(tokenizer_name, rows):
    tokenizer_path = get_tokenizer_path(tokenizer_name)
    texts = [text or "" for _, text in rows]
    if tokenizer_name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=tokenizer_path).encode(texts)
    else:
        encoded = Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, _), text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json", PIECE_MODEL])
def test_token_counts_match_reference_tokenizer(spark, tmp_path, name):
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        "\xa0",
        "́",
        "Σ",
        "'s",
        "7",
        "<|endoftext|>",
        "-",
        "word",
        "İ",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=8))) for i in range(300)
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(name),
        str(tmp_path / "cache"),
    )
    assert_rows(counts_df, reference_token_counts(name, rows))


def test_only_distinct_cache_misses_are_appended(spark, tmp_path, any_limits):
    cache_path = str(tmp_path / "cache")

    def run_and_count_cache_entries(tokenizer_name, rows):
        assert_rows(
            count_tokens(
                documents(spark, rows), get_tokenizer_path(tokenizer_name), cache_path
            ),
            reference_token_counts(tokenizer_name, rows),
        )
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).count()

    assert (
        run_and_count_cache_entries(
            WORD_TOKENIZER,
            [(1, "one two"), (2, " one\n\ntwo "), (3, "three"), (4, "three")],
        )
        == 2
    )
    assert (
        run_and_count_cache_entries(
            WORD_TOKENIZER, [(5, "one\ttwo"), (6, "four"), (6, "four")]
        )
        == 3
    )
    assert (
        run_and_count_cache_entries(PIECE_MODEL, [(1, "one two"), (2, " one\n\ntwo ")])
        == 5
    )


def test_reuses_cached_count_and_ignores_duplicate_cache_entries(spark, tmp_path):
    docs_df = documents(spark, [(1, "one two")])
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    count_tokens(docs_df, tokenizer_path, str(tmp_path / "true"))
    altered_cache_df = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(str(tmp_path / "true"))
        .replace(2, 99, "n_tokens")
    )
    altered_cache_df.union(altered_cache_df).write.partitionBy("tokenizer").parquet(
        str(tmp_path / "altered")
    )
    assert_rows(
        count_tokens(docs_df, tokenizer_path, str(tmp_path / "altered")), [(1, 7, 99)]
    )


def test_empty_input_does_not_create_cache(spark, tmp_path):
    assert_rows(
        count_tokens(
            documents(spark, []),
            get_tokenizer_path(WORD_TOKENIZER),
            str(tmp_path / "cache"),
        ),
        [],
    )
    assert not (tmp_path / "cache").exists()
