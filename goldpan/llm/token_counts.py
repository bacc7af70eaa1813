"""Token counting with a cache keyed by content digest, so each distinct text is tokenized only once across runs."""

import hashlib
import json
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from goldpan.llm.execution import (
    join_to_documents,
    make_batch_udf,
    make_corpus_lookup,
    row_key,
    sanitize_text,
)
from goldpan.llm.kernels.counting import TokenCounter
from goldpan.plans.workspace import materialize, materialize_with_metrics
from goldpan.sources.filesystem import Location

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"

# Split pattern of word-level BPE tokenizers. Matches contractions, letters, digits and symbols, but not whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pre-tokenizers that drop all whitespace, and normalizers that never operate across whitespace boundaries.
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file: ``.json`` for the tokenizers library or ``.model`` for sentencepiece."""

    library: str
    definition: bytes
    ignores_spacing: bool

    @classmethod
    def load(cls, path: str) -> Self:
        if not path.endswith((".json", ".model")):
            raise ValueError(
                f"A tokenizer file ends in .json or .model, but got {path}"
            )
        definition = Path(path).read_bytes()
        if path.endswith(".model"):
            return cls("sentencepiece", definition, ignores_spacing=False)
        return cls(
            "tokenizers", definition, _is_whitespace_invariant(json.loads(definition))
        )

    @property
    def digest(self) -> str:
        """Hash of the tokenizer file and library version, so a change to either invalidates cached counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.definition
        ).hexdigest()

    def normalized(self, text: Column) -> Column:
        """Collapse and trim whitespace if doing so cannot change the token count."""
        return (
            trim(regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "))
            if self.ignores_spacing
            else text
        )


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without adding BOS, EOS or other special tokens.

    Counts are looked up in the cache at ``cache_path`` by the digests of the normalized text and the tokenizer. For
    each cache miss, one text is tokenized and its count is appended. The cache is append-only and can be shared across
    corpora and tokenizers. Entries appended by more than one run are deduplicated on read.

    A null or empty text has zero bytes and tokens. Rows with null or duplicate ids are counted as usual, and other
    columns are ignored. An empty table returns no rows and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.load(tokenizer_path)
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    digest = unhex(sha2(tokenizer.normalized(col("text")), 256)).alias("digest")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    hashed_docs = materialize(
        docs.select("doc_id", row_key().alias("key"), digest, n_bytes)
    )
    distinct_digests = hashed_docs.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )

    cache_misses = distinct_digests.join(
        _read_cached_counts(spark, cache_path, tokenizer), "digest", "anti"
    )
    cache_misses, metrics = materialize_with_metrics(
        cache_misses.select("key", "digest"), n=count("*")
    )
    if metrics["n"]:
        count_udf = make_batch_udf(
            spark,
            "long",
            TokenCounter,
            tokenizer.library,
            tokenizer.definition,
            tokenizer.ignores_spacing,
        )
        new_entries = join_to_documents(docs, cache_misses, "miss", "inner").select(
            "miss.digest", count_udf("text").alias("n_tokens")
        )
        new_entries.distinct().write.mode("append").parquet(
            f"{cache_path}/tokenizer={tokenizer.digest}"
        )

    counts = distinct_digests.select("digest", "copies").join(
        _read_cached_counts(spark, cache_path, tokenizer), "digest"
    )
    with_counts = make_corpus_lookup(counts, matches="copies").attach_to(
        hashed_docs.drop("key"), "digest"
    )
    return with_counts.select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(
    spark: SparkSession, cache_path: str, tokenizer: Tokenizer
) -> DataFrame:
    if Location(spark, cache_path).exists():
        entries = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    else:
        entries = spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    tokenizer_entries = entries.filter(col("tokenizer") == tokenizer.digest)
    return tokenizer_entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _is_whitespace_invariant(definition: dict) -> bool:
    """Return whether a text is guaranteed to tokenize word by word, regardless of the whitespace between words."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(sequence_key, [step]) if step else []

    return (
        any(
            step in _WHITESPACE_PRE_TOKENIZERS
            for step in get_steps("pre_tokenizer", "pretokenizers")[:1]
        )
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )
