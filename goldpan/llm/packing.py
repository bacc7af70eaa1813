"""Pack tokenized documents into fixed-length training sequences using first-fit decreasing within random groups.

Documents are partitioned into groups of a few megabytes by a seeded hash, which also mixes the sources. This is the
only shuffle of the text: each task tokenizes its groups and packs them independently, using a tournament tree over the
sequences' remaining capacity. Memory scales with group size rather than corpus size, and token ids are never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from goldpan.llm.execution import broadcast_per_worker, sanitize_text
from goldpan.llm.kernels.bins import GroupPacker
from goldpan.llm.token_counts import Tokenizer
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import cap_partitions
from goldpan.plans.workspace import materialize_with_metrics

# Per-row overhead added to the text size, so that groups of empty documents are also bounded.
ROW_BYTES = 64

# Number of copies of a row that one task generates per batch.
COPY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SequencePacker:
    """Packs each text's token ids, followed by ``end_id``, into sequences of at most ``length`` tokens.

    Documents are split every ``length`` tokens and the remainder is kept intact, unless a group's padding ratio would
    exceed ``max_padding``. In that case the least full sequences are split to fill the others. Each group holds about
    ``group_bytes`` of text and is always allowed one final partially filled sequence.

    A null or empty text produces only the end id. Rows with null or duplicate ids, and fully duplicate rows, are packed
    like any other. Pieces of equal length are ordered by id and then text, so the result is independent of the input
    partitioning. Texts are tokenized without truncation, using about 30 bytes of memory per input byte. Other columns
    are ignored, and empty input returns no rows.
    """

    tokenizer_path: str
    length: int = 2048
    end_id: int = 1
    max_padding: float = 0.005
    group_bytes: int = 4 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.length < 1 or self.group_bytes < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                f"Length and group size must be positive, and the padding share below 1: {self}"
            )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` for each piece of each document.

        ``start`` is the piece's token offset in the document, and ``offset`` is its token offset in the sequence.
        ``ids`` holds little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.
        """
        piece_fields = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
        return self._by_group(
            docs, GroupPacker.pieces, f"doc_id {_id_type(docs)}, {piece_fields}"
        )

    def sequences(self, docs: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return the same packing with one row per training sequence: ``sequence_id, n_tokens, ids, pieces``.

        ``ids`` is padded to ``length`` with ``pad_id``, unless ``n_tokens`` is a power of two. ``pieces`` lists each
        piece's ``doc_id, start, length`` in order, from which attention masks and position ids can be derived.
        """
        pieces_type = (
            f"array<struct<doc_id: {_id_type(docs)}, start: long, length: long>>"
        )
        schema = (
            f"sequence_id long, n_tokens long, ids array<int>, pieces {pieces_type}"
        )
        return self._by_group(
            docs, lambda packer, table: packer.sequences(table, pad_id), schema
        )

    def _by_group(
        self,
        docs: DataFrame,
        pack_fn: Callable[[GroupPacker, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        spark = docs.sparkSession
        tokenizer = astuple(Tokenizer.load(self.tokenizer_path))
        packer = broadcast_per_worker(
            spark, GroupPacker, tokenizer, self.length, self.end_id, self.max_padding
        )
        hashed_df, total_bytes = self._drawn(docs)
        n_groups = max(1, math.ceil(total_bytes / self.group_bytes))
        group_id = pmod("draw", lit(n_groups)).cast("int").alias("group")
        grouped = hashed_df.select(group_id, "doc_id", sanitize_text().alias("text"))
        grouped = grouped.repartitionById(
            cap_partitions(spark, n_groups), "group"
        ).groupBy("group")
        return grouped.applyInArrow(lambda table: pack_fn(packer.value, table), schema)

    def _drawn(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Return ``doc_id, text, draw`` and the total size in bytes. ``draw`` is a seeded hash, stable across retries.

        Duplicate rows hash to the same group and can cause skew, so heavily duplicated rows are counted and salted.
        """
        docs = docs.select(
            "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
        )
        hashed_df = docs.withColumn("draw", xxhash64(lit(self.seed), "doc_id", "text"))
        size_bytes = F.sum(octet_length("text").cast("long") + ROW_BYTES).alias("bytes")
        is_skewed = (col("copies") > 1) & (col("bytes") > self.group_bytes // 4)
        key_stats = hashed_df.groupBy("draw").agg(
            count("*").alias("copies"), size_bytes
        )
        key_stats, metrics = materialize_with_metrics(
            key_stats, bytes=F.sum("bytes"), swamping=count_if(is_skewed)
        )
        if metrics["swamping"]:
            skewed_keys = Lookup.of(
                key_stats.filter(is_skewed), matches="copies"
            ).select("draw")
            row_counts = (
                skewed_keys.attach_to(hashed_df, "draw", "semi")
                .groupBy(*hashed_df.columns)
                .count()
            )
            hashed_df = skewed_keys.attach_to(hashed_df, "draw", "anti").unionByName(
                _replicate_rows(row_counts)
            )
        return hashed_df, metrics["bytes"] or 0


def _replicate_rows(row_counts: DataFrame) -> DataFrame:
    """Replicate each row ``count`` times, salting ``draw`` with the copy number."""
    batches = row_counts.withColumn(
        "first", expr(f"explode(sequence(1L, count, {COPY_BATCH_SIZE}))")
    )
    batches = batches.repartition(
        cap_partitions(row_counts.sparkSession, math.inf), "draw", "first"
    )
    copies = batches.withColumn(
        "copy",
        expr(f"explode(sequence(first, least(count, first + {COPY_BATCH_SIZE - 1})))"),
    )
    return copies.select("doc_id", "text", xxhash64("draw", "copy").alias("draw"))


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()
