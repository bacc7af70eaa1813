import math
import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import avg
from xxhash import xxh3_64_hexdigest, xxh64_intdigest

from goldpan.llm.fingerprints import (
    EMPTY_HASH,
    SUBSET_FRACTIONS,
    IMatch,
    fingerprint_similarity,
)
from goldpan.plans.limits import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from tests.llm.support import (
    HUGE_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings, table


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(16)
    return [(100 + i, random_text(rng, 200, vocabulary=20_000)) for i in range(150)]


def test_subset_hashes_depend_only_on_terms_in_idf_range(spark):
    texts = [
        "red green the",
        "the Green, RED; red rare",
        "red blue the",
        "blue green the",
        "the solo",
        "the other",
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = IMatch.fit(docs, (math.log(6 / 3), math.log(6 / 2)))
    fingerprints = [
        row.fingerprint for row in model.fingerprint(docs).orderBy("doc_id").collect()
    ]
    assert model.lexicon.rows == 3
    subset_hashes = [value.rpartition("-")[0] for value in fingerprints]
    assert [subset_hashes.index(value) for value in subset_hashes] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ] and len(set(fingerprints)) == 6


def reference_fingerprints(texts):
    def mix64(value):
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def hash_terms(terms):
        signed = sorted(term - 2**64 * (term >= 2**63) for term in terms)
        return (
            xxh3_64_hexdigest(struct.pack(f"<{len(signed)}q", *signed))
            if terms
            else EMPTY_HASH
        )

    word_sets = [
        set(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")) for text in texts
    ]
    term_sets = [
        {xxh64_intdigest("".join(map(str.lower, word)).encode()) for word in words}
        for words in word_sets
    ]
    doc_freqs = Counter(term for doc_terms in term_sets for term in doc_terms)
    lexicon = [
        term
        for term, doc_freq in doc_freqs.items()
        if 10 <= len(texts) / doc_freq <= 20_000
    ]
    salts = [mix64(mix64(42) + i) for i in range(len(SUBSET_FRACTIONS))]
    subsets = [
        {t for t in lexicon if mix64(t ^ salt) <= fraction * 2**64}
        for salt, fraction in zip(salts, SUBSET_FRACTIONS)
    ]
    return [
        "-".join(hash_terms(doc_terms & subset) for subset in [*subsets, doc_terms])
        for doc_terms in term_sets
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [MAX_BROADCAST_BYTES.default, 0], ids=["broadcast", "joined"]
)
def test_fingerprints_match_reference_implementation(spark, rows, broadcast_bytes):
    ids, texts = zip(*EDGE_CASE_ROWS, *rows, (12, HUGE_TEXT))
    docs = documents(spark, list(zip(ids, texts)))
    with settings(spark, {MAX_BROADCAST_BYTES: broadcast_bytes}):
        assert_rows(
            IMatch.fit(docs).fingerprint(docs).drop("text"),
            zip(ids, reference_fingerprints(texts)),
        )


def test_similarity_decreases_with_edit_size(spark, rows):
    model = IMatch.fit(documents(spark, rows))
    edits = [
        (
            edit_size,
            text,
            " ".join(text.split()[edit_size:] + other_text.split()[:edit_size]),
        )
        for (_, text), (_, other_text) in zip(rows, rows[1:])
        for edit_size in (0, 2, 50, 200)
    ]
    fingerprinted = model.fingerprint(
        table(spark, edits, "doc_id long, text string, edited string"),
        a="text",
        b="edited",
    )
    means = dict(
        fingerprinted.groupBy("doc_id")
        .agg(avg(fingerprint_similarity("a", "b")))
        .collect()
    )
    assert 1 == means[0] > means[2] > 0.6 > means[50] > 0.08 > 0.02 > means[200]


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, rows):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + rows))
    expected = IMatch.fit(docs).fingerprint(docs).collect()
    with settings(spark, {MAX_BROADCAST_BYTES: 0, MAX_TASK_ROWS: 8}):
        assert_rows(IMatch.fit(docs).fingerprint(docs), expected)
    assert len(expected) == len(EDGE_CASE_ROWS + rows)
    assert len({(row.text, row.fingerprint) for row in expected}) == len(
        {row.text for row in expected}
    )
    assert all(
        (set(row.fingerprint.split("-")) == {EMPTY_HASH})
        == (not (row.text or "").strip())
        for row in expected
    )


def test_similarity_ignores_subsets_empty_in_both_fingerprints(spark):
    pairs = [
        (f"a-b-{EMPTY_HASH}-{EMPTY_HASH}", f"a-c-d-{EMPTY_HASH}"),
        (EMPTY_HASH, EMPTY_HASH),
        (None, "a"),
    ]
    assert_rows(
        table(spark, pairs, "a string, b string").select(
            fingerprint_similarity("a", "b")
        ),
        [(1 / 3,), (1.0,), (None,)],
    )


def test_empty_table(spark):
    model = IMatch.fit(documents(spark, []))
    assert_rows(model.fingerprint(documents(spark, [])), [])
    assert (
        model.fingerprint(documents(spark, [(1, "a"), (2, "b")]))
        .select("fingerprint")
        .distinct()
        .count()
        == 2
    )
