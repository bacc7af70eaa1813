"""Queries that run each corpus operator on a full table. Each takes a Spark session and the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from goldpan.llm.decontamination import Decontaminator
from goldpan.llm.html_extraction import extract_main_text
from goldpan.llm.language_id import LanguageIdentifier
from goldpan.llm.line_dedup import remove_repeated_runs
from goldpan.llm.lm_scoring import InterpolatedModel
from goldpan.llm.packing import SequencePacker
from goldpan.llm.resampling import ImportanceResampler
from goldpan.llm.search import LexicalIndex
from goldpan.llm.secret_scan import find_secrets
from goldpan.llm.sentence_pieces import PieceCodec
from goldpan.llm.simhash import SimHash
from goldpan.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    load_table,
    get_tokenizer_path,
)
from goldpan.llm.token_counts import count_tokens
from goldpan.plans.workspace import new_scratch_path

CONTEXT_TOKENS = 2048


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    extracted_df = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model and a unigram baseline, both trained on six of seven folds."""
    return InterpolatedModel(
        load_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    ).scores()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and count the lines removed from each document."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs, count_as="n_removed_lines")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matching item ids."""
    decontaminator = Decontaminator(load_table(spark, data_dir, "benchmark"))
    overlap_df = decontaminator.find(load_table(spark, data_dir, "documents"))
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts by kind and a digest of the standalone (strong) matches."""
    secrets_df = find_secrets(load_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return secrets_df.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    codec = PieceCodec.load(get_tokenizer_path(PIECE_MODEL), packed=True)
    return codec.round_trip(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = SimHash().groups(load_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds; ``held_out`` marks the fifth."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = LanguageIdentifier.fit(
        docs.filter(~held_out), get_tokenizer_path(PIECE_MODEL)
    ).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document using a fresh cache, and flag documents that exceed the context length."""
    docs = load_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        get_tokenizer_path(WORD_TOKENIZER),
        new_scratch_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    packer = SequencePacker(get_tokenizer_path(WORD_TOKENIZER), CONTEXT_TOKENS)
    pieces = packer.pieces(load_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank the 25% selected by importance resampling."""
    docs = load_table(spark, data_dir, "documents")
    scores = ImportanceResampler.fit(
        docs, load_table(spark, data_dir, "benchmark")
    ).scores(docs)
    return scores.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = LexicalIndex.build(load_table(spark, data_dir, "documents"))
    return index.search(load_table(spark, data_dir, "benchmark"), k=50)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
