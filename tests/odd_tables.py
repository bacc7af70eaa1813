"""Small test tables of edge-case values. All data is synthetic, including the malformed lines."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from goldpan.sources.schemas import SURVEY_FIELDS, TABLE_SCHEMAS
from tests.brute_force import skewed_ratings, topical_texts
from tests.support import arrow_table

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        " padded ",
        "10",
        "2",
        "#hash",
        "Côte",
        "\U0001f600",
        "￮",
        "﻿mark",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "tab\t",
        "nul\0",
    ),
]
SALARIES = [
    *(
        None,
        "NA",
        "0",
        "0.00",
        "",
        "na",
        " 41000 ",
        "12,00,000",
        "1e+05",
        "-2,500.75",
        "+7",
        ".5",
        "5.",
        "1E3",
        "5\n",
    ),
    *(
        "NaN",
        "Infinity",
        "70f",
        "52 000",
        "0x10",
        "1e999",
        "9" * 100,
        "٣",
        "\t7",
        "-1e12",
        "60000",
        "85000.125",
    ),
]
RATING_TEXTS = [
    None,
    "",
    "five",
    "0",
    "5.5",
    "4.",
    ".5",
    "+4",
    " 4",
    "4\n",
    "4e0",
    "NaN",
    "4,5",
    "04",
    "4.50",
]
WATCHED_LISTS = [
    None,
    [],
    [None],
    ["b", "a", "a"],
    ["a", "b"],
    ["a", "gone"],
    EDGE_CASE_STRINGS[:3],
]


def write_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    texts = [
        *topical_texts(1),
        *((1000 + index, value) for index, value in enumerate(EDGE_CASE_STRINGS)),
    ]
    tables = {
        "survey_responses": [
            _random_survey_response(rng, index) for index in range(300)
        ],
        "survey_questions": [
            ("country", 3, "Where?"),
            ("salary", 52, None),
            ("Hobby", 1, "Not this one"),
        ],
        "ratings_train": _raw_ratings(rng, seed=1),
        "ratings_test": _raw_ratings(rng, seed=2),
        "rating_feed": _feed_events(rng, _raw_ratings(rng, seed=3)),
        "basket_pairs": _basket_pairs(rng),
        "watched_itemsets": list(enumerate(WATCHED_LISTS)),
        "review_texts": texts,
        "review_feed": _feed_events(
            rng,
            [(rng.randrange(40), text) for _, text in topical_texts(2)]
            + [(2, "unseen tea0")],
        ),
        "documents": texts,
        "upload_lines": _upload_rows(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _random_survey_response(rng, index):
    answers = dict.fromkeys(SURVEY_FIELDS, "NA") | {
        "respondent": 7 * index - 50,
        "hobby": rng.choice(EDGE_CASE_STRINGS),
        "country": rng.choice(["Aland", None, rng.choice(EDGE_CASE_STRINGS)]),
        "currency": rng.choice([None, "NA", "ALL", "Euro"]),
        "salary": rng.choice(SALARIES),
        "salary_type": rng.choice([None, "Monthly", "Weekly", "Yearly", "monthly"]),
        "language_worked_with": rng.choice(
            [None, "NA", "", " ; ", "C;C; Go ", "C;Go;R;", "c;R", "NA;C"]
        ),
        "survey_easy": rng.choice(EDGE_CASE_STRINGS),
    }
    for aspect in range(1, 11):
        edge_case_value = rng.choice([None, "0", "11", "01", " 1", "1.0"])
        answers[f"assess_job{aspect}"] = (
            edge_case_value if rng.random() < 0.03 else str(rng.randint(1, 10))
        )
    return tuple(answers.values())


def _raw_ratings(rng, seed):
    rows = [
        (user, item, f"{rating:g}")
        for user, item, rating in skewed_ratings(seed, users=35 + 5 * seed)
    ]
    rows += [(f"u{user}", item, "5") for user in range(12) for item in ("i3", "i4", "")]
    rows += [
        (
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice("12345"),
        )
        for _ in range(60)
    ]
    return [
        *rows,
        *(("u1", "i7", text) for text in RATING_TEXTS),
        ("user_id", "item_id", "rating"),
        (None, None, None),
    ]


def _feed_events(rng, payloads):
    """Generate four days of events: on time, exactly or just over a day late, undated, future-dated and duplicated."""
    events = []
    for event_id, payload in enumerate(payloads):
        logged_at = datetime(2025, 3, 8) + timedelta(hours=6 * rng.randrange(16))
        delay_seconds = rng.choice([None, 0, 0, 1, 86_400, 86_401, -3600])
        events.append(
            (
                event_id,
                *payload,
                (
                    None
                    if delay_seconds is None
                    else logged_at - timedelta(seconds=delay_seconds)
                ),
                logged_at,
            )
        )
    return events + events[::7]


def _basket_pairs(rng):
    frequent_items = [
        "a",
        "b",
        "",
        " ",
        "10",
        "2",
        "a,b",
        "two\nlines",
        "\U0001f600",
        "￮",
    ]
    basket_ids = [*EDGE_CASE_STRINGS, *map(str, range(100, 260))]
    pairs = [
        (basket_id, item)
        for basket_id in basket_ids
        for item in [*rng.choices(frequent_items, k=7), rng.choice(EDGE_CASE_STRINGS)]
    ]
    return [
        *pairs,
        *(("long", f"word{n}") for n in range(500)),
        *(("long", item) for item in frequent_items),
        ("bare", None),
    ]


def _upload_rows():
    header = ",".join(SURVEY_FIELDS)
    answers = ["1", '"a, ""b"""', "", "NA", *["x"] * 125]
    malformed_lines = ["", "a", '"open,b,3', 'a"b,c,3', '"a"b,c,3', ' "a",b,3', "a;b;3"]
    files = {
        ("survey", "good"): [
            header,
            *map(",".join, [answers, answers[1:], [*answers, ""]]),
            header,
            *malformed_lines,
        ],
        ("survey", "quoted"): [
            ",".join(f'"{name}"' for name in SURVEY_FIELDS),
            header,
            "," * 128,
        ],
        ("survey", "renamed"): [header.replace(",country,", ",Country,"), header],
        ("survey", "broken"): ['"', header],
        ("ratings", "plain"): [
            "u,i,r",
            "a,b,4",
            "u,i,r",
            '"a,1", b,"4.0",x',
            ",b,3",
            'a,"",9',
            *malformed_lines,
        ],
        ("ratings", "headless"): ["a,b,4", "a,b,4", "a,c,4", "u,i,r", "a,b,", "a,b,6"],
        ("baskets", "\U0001f600"): [
            "n,a",
            '"n","a",extra',
            "n, a",
            "n,",
            'n,a,"',
            *malformed_lines,
        ],
        ("baskets", "￮"): [
            "n,a",
            "100,a",
            "n,null",
            *(f"{n},{item}" for n in range(240, 280) for item in "az"),
        ],
        ("reviews", "b"): ["", " ", 'one\xa0two "three",\x0bfour', "same", "same"],
        ("reviews", "B"): ["first"],
    }
    return [
        (f"{dataset}/{name}", 2 * index + 5, dataset, line)
        for (dataset, name), lines in files.items()
        for index, line in enumerate(lines)
    ]
