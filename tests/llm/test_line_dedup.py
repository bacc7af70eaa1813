import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

from pyspark.sql.functions import arrow_udf

from goldpan.llm.line_dedup import (
    BoilerplateThresholds,
    remove_repeated_runs,
    find_repeated_runs,
)
from goldpan.llm.suffix_array import SuffixArray
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, get_executed_plan, table


def brute_force(rows, min_chars, min_count=10, min_bytes=8):
    """Deduplicate runs of lines by comparing each suffix with all earlier suffixes."""
    seen_suffixes = defaultdict(list)
    line_counts = Counter(
        line.strip(" \t\r") for _, text in rows for line in text.split("\n")
    )
    for doc_id, text in sorted(rows):
        lines, deleted_indices = text.split("\n"), set()
        for start in range(len(lines)):
            suffix = [line.strip(" \t\r") for line in lines[start:]]
            run = max(
                (commonprefix([suffix, other]) for other in seen_suffixes[suffix[0]]),
                key=len,
                default=[],
            )
            has_boilerplate = any(
                line_counts[line] >= min_count and len(line.encode()) >= min_bytes
                for line in run
            )
            if has_boilerplate or sum(len(line) + 1 for line in run) >= min_chars:
                deleted_indices.update(range(start, start + len(run)))
            seen_suffixes[suffix[0]].append(suffix)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        ), len(deleted_indices)


def test_suffix_array_matches_sorted_suffixes(spark):
    rng = random.Random(6)
    sequences = [
        rng.choices([0, 0, 0, 5], k=size) for size in (1, 2, 3, 4, 8, 9, 16, 13, 13)
    ] + [[0] * 16, [7]]
    rows, first_positions = [], {}
    for sequence_id, sequence in enumerate(sequences):
        for offset, symbol in enumerate(sequence):
            rows.append(
                (
                    100 * sequence_id + offset,
                    symbol,
                    len(sequence) - offset,
                    len(sequence),
                )
            )
            first_positions.setdefault(
                tuple(sequence[offset:]), 100 * sequence_id + offset
            )
    sorted_suffixes = sorted(first_positions)
    expected = []
    for index, (previous, suffix) in enumerate(
        zip([(), *sorted_suffixes], sorted_suffixes)
    ):
        lcp = len(commonprefix([previous, suffix]))
        expected.append(
            (
                index,
                first_positions[suffix],
                len(suffix),
                first_positions[previous] if lcp else None,
                lcp or None,
            )
        )
    entries = SuffixArray(
        table(spark, rows, "at long, symbol long, length long, size long")
    ).entries()
    assert_rows(entries.select("index", "first", "length", "previous", "lcp"), expected)


def test_deduplication_matches_brute_force(spark, any_limits):
    rng = random.Random(7)
    lines = ["", "a", " a\r", "bb", "cccc", "d" * 8, "e" * 12, "f" * 20]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*lines, f"unique {rng.random()}"])
                for _ in range(rng.randrange(1, 9))
            ),
        )
        for doc_id in rng.sample(range(1000), 120)
    ]
    rows += [(2000 + i, text) for i, (_, text) in enumerate(rows[:5] * 3)] + [
        (3000, "\n".join(["again"] * 8))
    ]
    assert_rows(
        remove_repeated_runs(documents(spark, rows), 12, count_as="n"),
        brute_force(rows, 12),
    )


def test_removes_short_boilerplate_lines(spark, any_limits):
    def make_text(doc_id, notice):
        return (
            f"own {doc_id}\n{notice}more {doc_id}\nYes.\nend {doc_id}"
            + "\nThank you." * (doc_id < 9)
        )

    rows = [
        (
            i or None,
            make_text(
                i, " All rights reserved.\r\n" if i % 2 else "All rights reserved.\n"
            ),
        )
        for i in range(10)
    ]
    duplicate_rows = [(20, "Once more.\nOnce more.")] * 10
    expected = [(*row, 0) for row in [rows[0], *duplicate_rows]] + [
        (i, make_text(i, ""), 1) for i in range(1, 10)
    ]
    assert_rows(
        remove_repeated_runs(documents(spark, rows + duplicate_rows), count_as="n"),
        expected,
    )


def test_boilerplate_lines_merge_with_adjacent_runs(spark):
    rng = random.Random(8)
    lines = ["", "a b", "c\td", "word", "a longer line"]
    rows = [
        (i, "\n".join(rng.choice([*lines, f"u {rng.randrange(60)}"]) for _ in range(8)))
        for i in range(60)
    ]
    cleaned = remove_repeated_runs(
        documents(spark, rows),
        20,
        boilerplate=BoilerplateThresholds(min_bytes=3),
        count_as="n",
    )
    assert_rows(cleaned, brute_force(rows, 20, min_bytes=3))


def test_detects_boilerplate_by_relative_frequency_in_any_script(spark):
    def make_text(doc_id, *notices):
        return "\n".join(
            [
                f"own {doc_id}",
                *notices[:1],
                f"more {doc_id}",
                *notices[1:],
                f"end {doc_id}",
            ]
        )

    endings = {doc_id: "\nreturn None" * (doc_id % 10 == 0) for doc_id in range(200)}
    rows = [
        (doc_id, make_text(doc_id, "Advertisement", "版权所有") + ending)
        for doc_id, ending in endings.items()
    ]
    cleaned = remove_repeated_runs(
        documents(spark, rows), boilerplate=BoilerplateThresholds(min_share=0.05)
    )
    assert_rows(
        cleaned,
        [
            rows[0],
            *(
                (doc_id, make_text(doc_id) + endings[doc_id])
                for doc_id in range(1, 200)
            ),
        ],
    )


def test_finds_maximal_repeated_runs(spark):
    notice = "This notice is long enough to be a run all by itself."
    rows = [
        (1, f"{notice}\nfirst"),
        (2, f"Yes.\n{notice}\nBye."),
        (3, f"own\n{notice}\nBye.\nown too\nYes."),
    ]
    assert_rows(find_repeated_runs(documents(spark, rows)), [(2, 1, 1), (3, 1, 2)])


def test_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    cleaned = remove_repeated_runs(docs, drop_emptied=True)
    assert cleaned.dtypes == docs.dtypes
    assert_rows(
        cleaned.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row != EDGE_CASE_ROWS[3]],
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(cleaned))


def test_empty_table(spark):
    assert_rows(remove_repeated_runs(documents(spark, [])), [])


def test_result_can_be_passed_directly_to_python_udf(spark):
    cleaned = remove_repeated_runs(
        documents(spark, [(1, "again"), (2, "again\nown")]), min_chars=5
    )
    assert_rows(
        cleaned.select(arrow_udf(lambda texts: texts, "string")("text")),
        [("again",), ("own",)],
    )
    assert (
        get_executed_plan(
            remove_repeated_runs(cleaned.checkpoint(), drop_emptied=True)
        ).count("split(")
        == 1
    )
