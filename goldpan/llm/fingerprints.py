"""I-Match document fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kolcz et al., 2004).

Very common terms do not distinguish documents, and very rare terms are mostly noise, so the lexicon holds only the
terms in between. A fingerprint hashes a document's sorted distinct terms once for each of several random subsets of
the lexicon, so an edit changes only the hashes of the subsets that contain the edited terms.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    explode_outer,
    expr,
    log,
    size,
    split,
    when,
    zip_with,
)

from goldpan.llm.execution import (
    join_to_documents,
    make_batch_udf,
    bind,
    map_batches,
    row_key,
    temp_column_name,
    stored,
    sanitize_text,
)
from goldpan.llm.kernels.signatures import (
    Fingerprinter,
    SignatureGenerator,
    TermHasher,
    count_documents,
)
from goldpan.plans.lookup import Lookup

# Keep terms that occur in at most 1 in 10 and at least 1 in 20,000 documents.
IDF_BAND = (math.log(10), math.log(20_000))

# Fraction of the lexicon in each subset, from 1 down to about 1/1,500. Large subsets detect near-exact duplicates.
# Small subsets contain so few terms, even of a long document, that some of their hashes survive heavy edits.
SUBSET_FRACTIONS = tuple(2 ** (-i / 4.45) for i in range(48))

EMPTY_HASH = "0" * 16


@dataclass(frozen=True)
class IMatch:
    """A lexicon and its random subsets. Terms are lowercased tokens split on ASCII whitespace and punctuation.

    Each text is also hashed over a secondary lexicon of all terms. This prevents collisions between short or
    foreign-language texts that have no terms in the IDF band.
    """

    lexicon: Lookup
    shares: tuple[float, ...] = SUBSET_FRACTIONS
    seed: int = 42

    @classmethod
    def fit(
        cls, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, **kwargs
    ) -> Self:
        """Build the lexicon from terms with ``ln(N / df)`` in ``idf_band``. N includes null and duplicate rows."""
        partial_counts = map_batches(
            docs.select(sanitize_text().alias("text")),
            count_documents,
            "term long, n long",
        )
        doc_frequencies = partial_counts.groupBy("term").agg(F.sum("n").alias("df"))
        idf = log(docs.count() / col("df"))
        lexicon_df = doc_frequencies.filter(
            idf.between(idf_band[0] - 1e-9, idf_band[1] + 1e-9)
        )
        return cls(Lookup.of(stored(lexicon_df, "lexicon"), matches="df"), **kwargs)

    def fingerprint(self, docs: DataFrame, **columns: str) -> DataFrame:
        """Add a ``fingerprint`` column computed from ``text``, or one fingerprint column per ``name=column`` argument.

        A fingerprint is one 16-digit hex hash per subset followed by the secondary hash, joined by hyphens. Identical
        texts get identical fingerprints, and all texts with no terms, including nulls, share one. All rows are
        preserved, even with null or duplicate ids. All columns are preserved too, unless overwritten by an output
        column of the same name. Texts are never truncated, and hashing uses about 20 bytes of memory per input byte.
        An empty input produces no rows and an empty lexicon.

        A small lexicon is broadcast and a larger one is joined. Both strategies give the same result.
        """
        columns = columns or {"fingerprint": "text"}
        if self.lexicon.is_small:
            terms = self.lexicon.frame.select("term").toArrow()["term"].to_numpy()
            kernel_args = terms, self.shares, self.seed
            fingerprint_udf = make_batch_udf(
                docs.sparkSession, "string", Fingerprinter, *kernel_args, brief=True
            )
            return docs.withColumns(
                {
                    name: fingerprint_udf(sanitize_text(column))
                    for name, column in columns.items()
                }
            )
        temp_cols = {name: temp_column_name("signed") for name in columns}
        joined_df = docs
        for name, column in columns.items():
            joined_df = join_to_documents(
                joined_df, self._by_join(docs, column), temp_cols[name], text=column
            )
        return joined_df.withColumns(
            {name: col(temp_cols[name])["fingerprint"] for name in temp_cols}
        ).drop(*temp_cols.values())

    def _by_join(self, docs: DataFrame, column: str) -> DataFrame:
        spark = docs.sparkSession
        hash_terms_udf = make_batch_udf(spark, "array<long>", TermHasher)
        terms_df = docs.select(
            row_key(column).alias("key"),
            hash_terms_udf(sanitize_text(column)).alias("terms"),
        )
        terms_df = terms_df.select(
            "key", "key.doc_id", explode_outer("terms").alias("term")
        )
        sorted_terms = expr(
            "sort_array(collect_set(if(term IS NULL, NULL, struct(term, df IS NOT NULL AS is_listed))))"
        )
        doc_terms_df = (
            self.lexicon.attach_to(terms_df, "term", "left")
            .groupBy("key")
            .agg(sorted_terms.alias("terms"))
        )
        signature_udf = make_batch_udf(
            spark, "string", SignatureGenerator, self.shares, self.seed
        )
        return doc_terms_df.select("key", signature_udf("terms").alias("fingerprint"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes, ignoring subsets that are empty in both. Equal fingerprints score 1."""
    hash_matches = zip_with(
        split(left, "-"),
        split(right, "-"),
        lambda a, b: when((a != EMPTY_HASH) | (b != EMPTY_HASH), a == b),
    )

    def match_fraction(matches: Column) -> Column:
        return when(size(matches) == 0, 1.0).otherwise(
            size(array_remove(matches, False)) / size(matches)
        )

    return bind(array_compact(hash_matches), match_fraction)
