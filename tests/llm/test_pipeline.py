"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from goldpan.llm.tables import PIECE_MODEL, TABLE_SCHEMAS, get_tokenizer_path
from goldpan.sources.tables import save_table
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, random_text
from tests.support import arrow_table, assert_rows


def write_corpus(corpus_dir, rows, benchmark_items):
    docs = arrow_table(
        [(i, text, i and "en", None, text and len(text) or 0) for i, text in rows],
        TABLE_SCHEMAS["documents"],
    )
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("mine", len(docs)))
    pq.write_table(docs, corpus_dir / "documents.parquet")
    pq.write_table(
        arrow_table(enumerate(benchmark_items), TABLE_SCHEMAS["benchmark"]),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    rng = random.Random(18)
    passage, benchmark_item, long_text, text_a, text_b, text_c = (
        random_text(rng, num_words) for num_words in (60, 15, 3000, 40, 40, 40)
    )
    texts_by_id = {
        100: f"{text_a}\n{passage}",
        101: f"{passage}\n{text_b}",
        102: long_text,
        103: f"{long_text} more",
        104: f"{text_c} {benchmark_item}",
        105: benchmark_item,
    }
    corpus_dir = write_corpus(
        tmp_path, [*EDGE_CASE_ROWS, *texts_by_id.items()], [benchmark_item, None]
    )
    rows_without_letters = [EDGE_CASE_ROWS[index] for index in (0, 1, 2, 8, 10)]
    stage_changes = [
        (rows_without_letters, []),
        ([EDGE_CASE_ROWS[3], (101, texts_by_id[101])], [(101, text_b)]),
        ([(103, texts_by_id[103])], []),
        ([(104, texts_by_id[104]), (105, benchmark_item)], [(104, f"{text_c} …")]),
    ]
    docs, expected = spark.read.parquet(f"{corpus_dir}/documents.parquet"), [
        *EDGE_CASE_ROWS,
        *texts_by_id.items(),
    ]
    input_dtypes = docs.dtypes
    for (name, stage), (removed_rows, added_rows) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        docs = save_table(stage(spark, docs, corpus_dir), f"{corpus_dir}/{name}")
        expected = [row for row in expected if row not in removed_rows] + added_rows
        assert (
            docs.dtypes == input_dtypes and docs.filter("NOT lang <=> 'en'").isEmpty()
        )
        assert_rows(
            docs.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1])) for row in expected],
        )

    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).select(
        "doc_id", "ids", "is_lossless"
    )
    assert_rows(
        encoded,
        [
            (i, reference_tokenizer.encode(text), "▁" not in text)
            for i, text in expected
        ],
    )


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (
        result.columns == ["doc_id", "lang", "source", "n_tokens", "ids", "is_lossless"]
        and result.isEmpty()
    )
