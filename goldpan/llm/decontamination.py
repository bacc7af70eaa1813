"""Detect and remove benchmark contamination by streaming documents through a suffix automaton of benchmark items."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from goldpan.llm.execution import (
    join_to_documents,
    make_batch_udf,
    row_key,
    temp_column_name,
    sanitize_text,
    replace_text,
)
from goldpan.llm.kernels.automaton import OverlapFinder
from goldpan.plans.workspace import materialize, materialize_with_metrics

SPANS_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int, start_byte: int, end_byte: int>>"

# Placeholder for a removed passage. It counts as a word, so the text on either side cannot form a new match.
REDACTION_MARKER = "…"


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against the ``item_id`` and ``text`` of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A passage matches if it
    repeats ``min_words`` consecutive words of an item, or a contiguous ``min_coverage`` fraction of the item's words.

    About ``shard_bytes`` of items are broadcast at a time, and each worker builds their automata, which take roughly 25
    times as much memory. A larger benchmark is sharded, and each additional shard costs one more scan of the documents.

    Null texts and items have no words and match nothing. Items that share an id count as one, and an item with a null
    id matches but is not listed. Documents are evaluated independently, regardless of their ids. An empty benchmark
    produces no matches.
    """

    benchmark: DataFrame
    min_words: int = 10
    min_coverage: float = 1.0
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and min_coverage above 0 and at most 1"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words), ``spans`` and sorted ``item_ids`` for every row.

        A span is a passage's zero-based, end-exclusive range in words, in code points and in UTF-8 bytes.
        """
        matches = self._scan(docs.select("doc_id", "text"), "found").select(
            "doc_id", "found.*"
        )
        item_ids = sort_array(array_distinct(array_compact("item_ids"))).alias(
            "item_ids"
        )
        return matches.select(
            "doc_id",
            "n_words",
            _count_matched_words(col("spans")).alias("n_hit"),
            "spans",
            item_ids,
        )

    def remove(self, docs: DataFrame, max_hit_share: float = 0.5) -> DataFrame:
        """Replace every matched passage in ``docs`` with ``REDACTION_MARKER``. Other rows and columns are unchanged.

        A document is dropped if more than ``max_hit_share`` of its words are in matched passages.
        """
        match_col = temp_column_name("found")
        bytes_col = temp_column_name("data")
        spans = col(match_col)["spans"]
        filtered = self._scan(docs, match_col).filter(
            _count_matched_words(spans) <= max_hit_share * col(match_col)["n_words"]
        )
        filtered = filtered.withColumn(
            bytes_col, when(size(spans) > 0, sanitize_text().cast("binary"))
        )
        return replace_text(
            filtered, size(spans) > 0, _redact_spans(col(bytes_col), spans)
        ).drop(match_col, bytes_col)

    def _scan(self, docs: DataFrame, match_col: str) -> DataFrame:
        """Add the match results as the struct column ``match_col``.

        The first shard is matched inline. For the other shards, only the rows with hits are joined back.
        """
        first_finder, *other_finders = self._finders()
        if not other_finders:
            return docs.withColumn(match_col, first_finder(sanitize_text()))
        scans = (
            docs.select(row_key().alias("key"), finder(sanitize_text()).alias("found"))
            for finder in other_finders
        )
        hits = (
            materialize(
                scan.select("key", "found.*").filter(size("spans") > 0).distinct()
            )
            for scan in scans
        )
        agg_exprs = [
            flatten(collect_list(field)).alias(field) for field in ("spans", "item_ids")
        ]
        extra_col = temp_column_name("more")
        docs = join_to_documents(
            docs,
            reduce(DataFrame.union, hits).groupBy("key").agg(*agg_exprs),
            extra_col,
        )
        matches = col(match_col)
        extra_matches = col(extra_col)
        combined = matches.withField(
            "spans", _merged(concat(matches["spans"], extra_matches["spans"]))
        )
        combined = combined.withField(
            "item_ids", concat(matches["item_ids"], extra_matches["item_ids"])
        )
        docs = docs.withColumn(match_col, first_finder(sanitize_text()))
        return docs.withColumn(
            match_col, when(extra_matches.isNull(), matches).otherwise(combined)
        ).drop(extra_col)

    def _finders(self) -> Iterator[Callable[[Column], Column]]:
        id_type = self.benchmark.schema["item_id"].dataType.simpleString()
        result_schema = f"n_words long, spans {SPANS_SCHEMA}, item_ids array<{id_type}>"
        for shard in self._shards():
            ids, texts = (
                column.combine_chunks()
                for column in shard.select("item_id", "text").toArrow().columns
            )
            thresholds = self.min_words, self.min_coverage
            yield make_batch_udf(
                shard.sparkSession,
                result_schema,
                OverlapFinder,
                ids,
                texts,
                *thresholds,
            )

    def _shards(self) -> list[DataFrame]:
        """Split the benchmark into shards that exceed ``shard_bytes`` by at most one item."""
        item_bytes = octet_length("text") + 8
        items = self.benchmark.select(
            "item_id", sanitize_text().alias("text")
        ).distinct()
        items, metrics = materialize_with_metrics(
            items, size=coalesce(F.sum(item_bytes), lit(0))
        )
        if metrics["size"] <= self.shard_bytes:
            return [items]
        # Hash-partition the items into buckets of several shards each, then split each bucket by cumulative size.
        bucket = pmod(
            xxhash64("item_id", "text"),
            lit(metrics["size"] // (16 * self.shard_bytes) + 1),
        )
        byte_offset = (
            F.sum(item_bytes).over(
                Window.partitionBy(bucket).orderBy("item_id", "text")
            )
            - item_bytes
        )
        items = materialize(
            items.withColumns(
                {"heap": bucket, "cut": floor(byte_offset / self.shard_bytes)}
            )
        )
        shard_keys = sorted(items.select("heap", "cut").distinct().collect())
        return [
            items.filter((col("heap") == key.heap) & (col("cut") == key.cut))
            for key in shard_keys
        ]


def _count_matched_words(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )


def _redact_spans(text_bytes: Column, spans: Column) -> Column:
    """Return the text with each span replaced by ``REDACTION_MARKER``.

    Slices by byte offset, because locating a code point requires a scan from the start of the string.
    """
    starts = concat(array(lit(0)), spans["end_byte"])
    ends = concat(spans["start_byte"], array(octet_length(text_bytes)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, REDACTION_MARKER)


def _merged(spans: Column) -> Column:
    """Sort the spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span
        for field in ("end_word", "end", "end_byte"):
            extended_span = extended_span.withField(
                field, greatest(last_span[field], span[field])
            )
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(
            last_span["end_word"] >= span["first_word"], merged_spans
        ).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(SPANS_SCHEMA), merge_span)
