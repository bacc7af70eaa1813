"""Tests for secret scanning. All credentials and addresses here are synthetic."""

import random
import re

import regex

from goldpan.llm.secret_scan import RULES, SCOPE_BREAK_PATTERN, SECRET, find_secrets
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, get_executed_plan

AWS_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "madeUp0Key/" * 3
HEX_SECRET = "0123abcd" * 3


def brute_force(text, max_distance):
    scope_breaks = [
        match.start() for match in regex.finditer(SCOPE_BREAK_PATTERN, text)
    ]
    candidates = [
        (
            match.start(rule.span_group),
            rule_index,
            match.end(),
            rule,
            sum(offset <= match.start() for offset in scope_breaks),
        )
        for rule_index, rule in enumerate(RULES)
        for match in regex.finditer(rule.pattern, text, regex.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rule.kind, rule.role, rule.strong, start, end)
        for start, _, end, rule, scope in sorted(candidates)
        if rule.strong
        or any(
            scope == other_scope
            and (other_rule.role == SECRET) != (rule.role == SECRET)
            for other_start, _, other_end, other_rule, other_scope in candidates
            if 0 <= max(other_start - end, start - other_end) <= max_distance
        )
    ]


def test_spans_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        AWS_ACCESS_KEY_ID,
        AWS_ACCESS_KEY_ID[:-1],
        FAKE_SECRET,
        HEX_SECRET,
        HEX_SECRET[1:],
        "Token: ",
        "API_KEY='",
        "password=abc",
        "pwd=x",
        "user=ann",
    ]
    fragments += [
        "https://db.example.org/x",
        "host: db.example.org",
        "ftp://ann:x1@example.org",
    ]
    fragments += [" ", " ", " ", "\n", "\n\n", "\n[b]", "😀é", " and so on " * 3]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=25))) for i in range(300)
    ]
    rows += [
        rows[-1],
        (None, rows[-2][1]),
        (500, f"user=ann token={HEX_SECRET}\n" * 300),
    ]
    findings_df = find_secrets(
        with_conflicting_columns(documents(spark, rows)), reach=40
    )
    assert_rows(
        findings_df, [(doc_id, brute_force(text or "", 40)) for doc_id, text in rows]
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(findings_df))


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"see {FAKE_SECRET}": [],
        "user=ann at https://example.org": [],
        f"{AWS_ACCESS_KEY_ID} {FAKE_SECRET}": ["access", "random"],
        f"{AWS_ACCESS_KEY_ID}\n\n{FAKE_SECRET}": ["access"],
        f"{AWS_ACCESS_KEY_ID}\n[other]\n{FAKE_SECRET}": ["access"],
        AWS_ACCESS_KEY_ID + " " * 200 + FAKE_SECRET: ["access", "random"],
        AWS_ACCESS_KEY_ID + " " * 201 + FAKE_SECRET: ["access"],
        f"https://example.org/?v={FAKE_SECRET}": [],
        "Server=db.example.org;Uid=ann;Pwd=x1": ["host", "account", "passcode"],
        "postgres://ann:madeup@db.example.org:5432/shop": ["url_password", "url_host"],
        f'token = "{HEX_SECRET}"': ["assign", "hex"],
        "token=token: long_enough": [],
    }
    findings_df = find_secrets(documents(spark, list(enumerate(cases))))
    assert_rows(findings_df.select("doc_id", "spans.kind"), enumerate(cases.values()))


def test_url_password_of_any_length_is_paired_with_host(spark):
    rows, expected = [], []
    for length in (5, 197, 198, 5000):
        url = f"https://ci:{'x' * length}@example.org:8443 "
        spans = [
            ("url_password", "secret", 5, length + 11),
            ("url_host", "endpoint", length + 11, len(url) - 1),
        ]
        rows.append((length, url * 2))
        expected.append(
            (
                length,
                [
                    (*labels, False, offset + start, offset + end)
                    for offset in (0, len(url))
                    for *labels, start, end in spans
                ],
            )
        )
    assert_rows(find_secrets(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_secrets(documents(spark, [])), [])
