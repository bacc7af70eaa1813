import math
import random
import re

import pyarrow as pa
import pytest

from goldpan.llm.decontamination import Decontaminator
from goldpan.llm.kernels import automaton
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, get_executed_plan, table

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


def brute_force(rows, benchmark, min_words, min_coverage):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in benchmark):
        size = min(min_words, math.ceil(min_coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize(
    ("min_words", "min_coverage", "shard_bytes"),
    [(10, 1, 10**6), (6, 0.5, 10**6), (7, 1, 600)],
)
def test_overlaps_match_brute_force(spark, min_words, min_coverage, shard_bytes):
    rng = random.Random(4)
    benchmark = [
        (i % 25, " ".join(rng.choices("aBcé", k=rng.randrange(4, 25))))
        for i in range(30)
    ]
    benchmark += [
        (40, None),
        (41, "?!"),
        (None, "WORD"),
        (42, "same few words"),
        (42, "same few words"),
        (43, "few"),
    ]
    rows = list(EDGE_CASE_ROWS)
    for i in range(150):
        passage = rng.choice(benchmark[:30])[1][i % 9 :]
        rows.append(
            (
                100 + i,
                " ".join(
                    [*rng.choices("Abcéz", k=30), passage, *rng.choices("ab", k=i % 4)]
                ),
            )
        )
    decontaminator = Decontaminator(
        with_conflicting_columns(items(spark, benchmark)),
        min_words,
        min_coverage,
        shard_bytes,
    )
    overlaps = decontaminator.find(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        overlaps.drop("spans"), brute_force(rows, benchmark, min_words, min_coverage)
    )


@pytest.mark.parametrize("seed", range(40))
def test_overlap_finder_matches_brute_force_for_any_lane_and_automaton_size(
    monkeypatch, seed
):
    rng = random.Random(seed)
    monkeypatch.setattr(automaton, "LANE_WORDS", rng.choice([1, 3, 128]))
    monkeypatch.setattr(automaton, "AUTOMATON_BYTES", rng.choice([1, 90, 10**6]))
    thresholds = rng.choice([1, 5, 10]), rng.choice([0.4, 1])
    benchmark = [
        (i, " ".join(rng.choices("abcd", k=rng.randrange(30)))) for i in range(12)
    ]
    rows = [
        (i, " ".join(rng.choices("abcdz"[: 4 + i % 2], k=rng.randrange(400))))
        for i in range(10)
    ]
    rows += [(10, ""), *((11 + i, f"{text[i:]} {text}") for i, text in benchmark)]
    finder = automaton.OverlapFinder(*map(pa.array, zip(*benchmark)), *thresholds)
    actual = [
        (
            doc_id,
            result["n_words"],
            sum(span["end_word"] - span["first_word"] for span in result["spans"]),
            result["item_ids"],
        )
        for doc_id, result in enumerate(
            finder(pa.array([text for _, text in rows])).to_pylist()
        )
    ]
    assert actual == list(brute_force(rows, benchmark, *thresholds))
    assert (
        finder(pa.array(["", "?"])).to_pylist()
        == [{"n_words": 0, "spans": [], "item_ids": []}] * 2
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 20])
def test_removes_contaminated_spans_and_drops_benchmark_copies(spark, shard_bytes):
    filler = "😀 " + "own " * 30
    rows = [
        (1, f"{filler}({BENCHMARK_ITEM.upper()}), and a tiny item.", 0),
        (2, f"{BENCHMARK_ITEM} indeed", 0),
        (3, f"one two three four five tiny item six seven eight nine ten {filler}", 0),
        (4, "one two three four five six seven eight nine", 0),
        (None, None, None),
    ]
    decontaminator = Decontaminator(
        items(spark, [(1, BENCHMARK_ITEM), (2, "Tiny item")]), shard_bytes=shard_bytes
    )
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, n_chars long")
    )
    cleaned = decontaminator.remove(docs)
    expected_texts = {
        1: f"{filler}(…), and a ….",
        3: rows[2][1].replace("tiny item", "…"),
    }
    assert cleaned.dtypes == docs.dtypes
    assert_rows(
        cleaned.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected_texts.items()] + rows[3:],
    )
    assert decontaminator.find(cleaned).filter("n_hit > 0").isEmpty()


def test_empty_tables(spark):
    overlaps = Decontaminator(items(spark, [])).find(
        documents(spark, [(1, BENCHMARK_ITEM)])
    )
    assert_rows(overlaps, [(1, 11, 0, [], [])])
    assert "Exchange" not in get_executed_plan(overlaps)
    assert_rows(
        Decontaminator(items(spark, [(1, BENCHMARK_ITEM)])).remove(
            documents(spark, [])
        ),
        [],
    )
