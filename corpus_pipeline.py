"""Pipeline from raw documents to training token ids. Each stage writes Parquet that the next stage reads.

Every stage processes texts of any length without truncation, returns no rows for empty input, and accepts extra
columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from goldpan.llm.cli import main
from goldpan.llm.decontamination import Decontaminator
from goldpan.llm.language_id import LanguageIdentifier
from goldpan.llm.line_dedup import remove_repeated_runs
from goldpan.llm.sentence_pieces import PieceCodec
from goldpan.llm.simhash import SimHash
from goldpan.llm.tables import PIECE_MODEL, load_table, get_tokenizer_path
from goldpan.plans.workspace import new_scratch_path
from goldpan.sources.tables import save_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no learned language with a probability above 0.5.

    Null and empty texts are therefore dropped, and duplicate rows are kept or dropped together. A null ``lang`` is
    filled with the predicted language, with ties broken by language name.
    """
    return LanguageIdentifier.fit(
        docs, get_tokenizer_path(PIECE_MODEL)
    ).keep_identified(docs, fill_in="lang")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become empty.

    Null ids sort first, and ties on id are broken by a hash of the text. Duplicate rows count as one document, and
    null and empty texts are left unchanged.
    """
    return remove_repeated_runs(docs, drop_emptied=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates, identified by SimHash fingerprint.

    Duplicate rows fall into the same group, as do all null and empty texts.
    """
    return SimHash(shingle_words=3, max_distance=2).deduplicate(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that consist mostly of such passages.

    Null and empty texts and benchmark items never match. Duplicate rows are processed identically.
    """
    return Decontaminator(load_table(spark, sf_dir, "benchmark")).remove(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to the exact text.

    A null or empty text yields only the BOS and EOS ids. Every row is encoded, including duplicates.
    """
    encoded_df = PieceCodec.load(get_tokenizer_path(PIECE_MODEL)).round_trip(docs)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, saving each output to the shared scratch directory.

    The first stage drops null and empty texts, and the third drops duplicate rows. Null ids and sources are passed
    through, as are extra columns until the last stage. Empty input produces an empty result.
    """
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    main({"run": run})
