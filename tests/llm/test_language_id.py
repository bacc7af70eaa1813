import math
import random

import numpy as np
import pyarrow as pa
import pytest

from goldpan.llm.kernels.lattice import Lattice, PieceTrie
from goldpan.llm.language_id import MAX_LANGUAGES, LanguageIdentifier
from goldpan.llm.tables import PIECE_MODEL, get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, table

LABELED_SCHEMA = "doc_id long, text string, lang string"

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "the ing er on an st",
    "bb": "sch ung ei er ü st",
    "cc": "ción os la er ñ an",
    "dd": "по ст ов на",
}


def random_sentence(rng, language):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randrange(1, 4)))
        for _ in range(12)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        (i, random_sentence(rng, language), language)
        for i, language in enumerate([*SYLLABLES, "aa", "aa"] * 30)
    ]
    rows += [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None), rows[0]]
    labeled = with_conflicting_columns(table(spark, rows, LABELED_SCHEMA))
    return LanguageIdentifier.fit(
        labeled, get_tokenizer_path(PIECE_MODEL), sample_size=40
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    pieces = [" ", "a", "b", " a", "ab", "ba", "aba", " abab", "bb", "éa"]
    probabilities = np.random.default_rng(13).dirichlet(np.ones(len(pieces) + 1))

    def iter_segmentations(text):
        if not text:
            yield []
        for end in range(1, len(text) + 1):
            if text[:end] in pieces or end == 1:
                piece_id = (
                    pieces.index(text[:end]) if text[:end] in pieces else len(pieces)
                )
                yield from (
                    [piece_id, *rest] for rest in iter_segmentations(text[end:])
                )

    words = ["ABABA", "b", "abxéab", "babbabab", "😀"]
    counts = np.array([2, 1, 3, 1, 5])
    likelihoods = []
    expected_counts = np.zeros(len(probabilities))
    for word, count in zip(words, counts):
        paths = [
            (path, probabilities[path].prod())
            for path in iter_segmentations(" " + word.lower())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight / likelihoods[-1])
    lattice = Lattice(PieceTrie(pieces), pa.array(words))
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probabilities), counts), expected_counts
    )


def test_long_word_does_not_underflow():
    # With p(aa) = p(a)^2, all segmentations are equally likely, and their count is a Fibonacci number.
    lattice = Lattice(PieceTrie([" ", "a", "aa"]), pa.array(["a" * 3000]))
    expected = (
        3000 * math.log(0.01) + 3001 * math.log((1 + 5**0.5) / 2) - math.log(5**0.5)
    )
    assert lattice.log_likelihoods(np.log([1, 0.01, 0.0001, 1]))[0] == pytest.approx(
        expected
    )


def test_likelihood_of_10k_character_word_sums_all_segmentations():
    expected, ratio = 0.0, math.inf
    for _ in range(10_000):
        ratio = 0.1 + 0.2 / ratio
        expected += math.log(ratio)
    lattice = Lattice(PieceTrie([" ", "a", "aa"]), pa.array(["a" * 10_000]))
    assert lattice.log_likelihoods(np.log([1, 0.1, 0.2, 1]))[0] == pytest.approx(
        expected, rel=1e-10
    )


def test_fit_rejects_too_many_labels(spark):
    labeled = table(
        spark, [(n, "text", f"l{n}") for n in range(MAX_LANGUAGES + 1)], LABELED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than"):
        LanguageIdentifier.fit(labeled, get_tokenizer_path(PIECE_MODEL))


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(14)
    labels = list(enumerate(list(SYLLABLES) * 25))
    rows = [
        (
            i,
            (
                random_sentence(rng, language).upper()
                if i % 3
                else random_sentence(rng, language)
            ),
        )
        for i, language in labels
    ]
    rows.append(
        (100, random_sentence(rng, "aa") * 200 + random_sentence(rng, "bb") * 2000)
    )
    predicted = model.predict(documents(spark, rows)).filter("score BETWEEN 0.9 AND 1")
    assert_rows(predicted.drop("score"), [*labels, (100, "bb")])
    np.testing.assert_allclose(
        np.exp(model.log_probabilities).sum(axis=0), [1] * len(SYLLABLES)
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert_rows(
        model.predict(docs).filter("lang_pred = 'und'"),
        [(i, "und", 0.0) for i in (1, 2, 3, None, 8)],
    )
    identified = model.keep_identified(docs, min_score=0)
    assert identified.dtypes == docs.dtypes
    assert_rows(
        identified.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))],
    )


def test_ties_resolve_to_first_language_and_low_confidence_texts_are_filtered_out(
    spark,
):
    uniform_model = LanguageIdentifier(
        ["a"], ["x", "y", "z"], np.full((2, 3), math.log(0.5))
    )
    docs = documents(spark, [(1, "a")])
    assert_rows(uniform_model.predict(docs), [(1, "x", 1 / 3)])
    assert (
        uniform_model.keep_identified(docs).isEmpty()
        and uniform_model.keep_identified(docs, 0.3, only=["y"]).isEmpty()
    )


def test_empty_tables(spark, model):
    assert_rows(model.predict(documents(spark, [])), [])
    empty_model = LanguageIdentifier.fit(
        table(spark, [], LABELED_SCHEMA), get_tokenizer_path(PIECE_MODEL)
    )
    docs = documents(spark, [(1, "text"), (2, "42")])
    assert_rows(empty_model.predict(docs), [(1, "und", 0.0), (2, "und", 0.0)])
    assert_rows(empty_model.keep_identified(docs), [(1, "text")])
