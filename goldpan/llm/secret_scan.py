"""Finding credentials by linking their parts, with built-in functions only.

A working credential has a secret, and mostly an identifier and an endpoint beside it. Strong patterns are reported
on their own. Weak ones, such as a user name, an address or a random-looking string, are everywhere in ordinary text
and are reported only where a complementary part stands close by.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from goldpan.llm.execution import bind, row_key, sanitize_text
from goldpan.plans.workspace import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"

SPANS_SCHEMA = (
    "array<struct<kind: string, role: string, strong: boolean, start: long, end: long>>"
)


@dataclass(frozen=True)
class Rule:
    """The leftmost non-overlapping matches of ``pattern``, less those whose ``group`` is under ``min_length`` long.

    A match's span is its ``span_group``, which must end where the match does.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    min_length: int = 1
    span_group: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHARS = r"[A-Za-z0-9+/_.=-]"
_KEY_CHARS = r"[A-Za-z0-9+/_-]"

RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHARS}+)",
        True,
        2,
        6,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", True),
    Rule("hex", SECRET, r"[0-9a-f]{24,}", True),
    Rule(
        "random",
        SECRET,
        rf"(?<!{_KEY_CHARS})(?={_KEY_CHARS}{{20}})(?={_KEY_CHARS}*?\d)(?={_KEY_CHARS}*?[a-z])(?={_KEY_CHARS}*?[A-Z]){_KEY_CHARS}+=*",
    ),
    Rule(
        "passcode",
        SECRET,
        rf"(?i)p(?<![a-z]p)((wd|ass|in){_ASSIGNMENT_PATTERN}{_VALUE_CHARS}+|assword{_ASSIGNMENT_PATTERN}{_VALUE_CHARS}{{1,5}}(?!{_VALUE_CHARS}))",
    ),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(user(_?name)?|login|uid|(client|account|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]+",
    ),
    Rule("url_password", SECRET, r"://[^\s/:@]*+:[^\s/@]++(?=@)"),
    Rule(
        "url",
        ENDPOINT,
        r"""(?i)(?<![a-z])[a-z][a-z0-9+]{1,15}://(?![^\s/@]*+@)[^\s"'<>]+""",
    ),
    Rule("url_host", ENDPOINT, r"://[^\s/@]++(@[\w.-]+(?::\d+)?)", span_group=1),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)(?::\d+)?",
    ),
)

# A blank line, a section header such as [default], or a document separator ends a scope.
SCOPE_BREAK_PATTERN = r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\]|---)"


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 200
) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, ordered by start and then as in ``rules``.

    A span gives a match's ``kind``, ``role``, whether it is ``strong``, and its code points from ``start`` (counting
    from 0) up to ``end``. A weak secret needs an identifier or endpoint, and those need a secret, in the same scope
    and at most ``reach`` code points away. A match that lies within another does not vouch for it, nor the reverse.

    Null and empty texts have no spans. Each row is scanned on its own, whether its id is null or repeats; other
    columns are ignored, and an empty table gives no rows.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    parts = materialize(_parts(docs, rules))
    reported = parts.filter("strong").unionByName(
        _filter_linked_matches(parts.filter(~col("strong")), parts, reach)
    )
    entry = struct(
        "start", "rule", struct("kind", "role", "strong", "start", "end").alias("span")
    )
    found = reported.groupBy("key").agg(
        sort_array(collect_list(entry))["span"].alias("spans")
    )
    rows = docs.select("doc_id", row_key().alias("key")).join(found, "key", "left")
    return rows.select(
        "doc_id", coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans")
    )


def _parts(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every match with its place and the number of its scope. No text, and so no secret, enters a shuffle."""
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    by_rule = texts.select(
        "key", posexplode(_matches_by_rule(col("text"), rules)).alias("rule", "matches")
    )
    matches = by_rule.select(
        "key", "rule", posexplode("matches").alias("number", "match")
    )
    matches = (
        matches.select("key", "rule", "number", "match.*").repartition("key").distinct()
    )

    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "rule").orderBy("number")
    )
    placed = matches.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    is_break = col("rule") == len(rules)
    scoped = placed.withColumn(
        "scope", count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    )
    traits = [
        get(lit([getattr(rule, trait) for rule in rules]), "rule").alias(trait)
        for trait in ("kind", "role", "strong")
    ]
    return scoped.filter(~is_break & col("passes")).select(
        "key", "scope", "rule", "start", "end", *traits
    )


def _matches_by_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """The matches of each rule and, last, the scope breaks. What only matters beside a secret is sought only then."""
    rules = [*rules, Rule("break", "scope", SCOPE_BREAK_PATTERN)]
    is_leading = [rule.strong or rule.role == SECRET for rule in rules]

    def complete(leading: Column) -> Column:
        secrets = array(
            *(
                leading[number]
                for number, rule in enumerate(rules)
                if rule.role == SECRET
            )
        )
        has_secret = exists(secrets, lambda matches: matches.isNotNull())
        return array(
            *(
                (
                    leading[number]
                    if is_leading[number]
                    else when(has_secret, _matches(text, rule))
                )
                for number, rule in enumerate(rules)
            )
        )

    sought = [
        _matches(text, rule) if leads else lit(None)
        for rule, leads in zip(rules, is_leading)
    ]
    return bind(array(*sought), complete)


def _matches(text: Column, rule: Rule) -> Column:
    """Each match's length, the gap since the one before, and whether it passes the rule; null without any."""

    def described(match: Column, gap: Column) -> Column:
        judged = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        passes = F.length(judged) >= rule.min_length
        before, length = F.length(gap), F.length(match)
        if rule.span_group:
            spanned = F.length(regexp_extract(match, rule.pattern, rule.span_group))
            before = before + length - spanned
            length = spanned
        return struct(
            before.alias("gap"), length.alias("length"), passes.alias("passes")
        )

    def with_gaps(found: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(found))
        return when(size(found) > 0, zip_with(found, gaps, described))

    return bind(regexp_extract_all(text, lit(rule.pattern), 0), with_gaps)


def _filter_linked_matches(weak: DataFrame, parts: DataFrame, reach: int) -> DataFrame:
    """The ``weak`` matches with a complementary part within reach.

    The interval join is an equi-join on cells of ``reach`` code points, which hold a bounded number of matches.
    """

    def in_cells(matches: DataFrame, margin: int) -> DataFrame:
        cells = sequence(
            floor((col("start") - margin) / reach), floor((col("end") + margin) / reach)
        )
        return matches.withColumn("cell", explode(cells))

    gap = greatest(
        col("other.start") - col("own.end"), col("own.start") - col("other.end")
    )
    linked = [
        *(
            col(f"own.{name}") == col(f"other.{name}")
            for name in ("key", "scope", "cell")
        ),
        (col("own.role") == SECRET) != (col("other.role") == SECRET),
        gap.between(0, reach),
    ]
    own = in_cells(weak, 0).alias("own")
    other = in_cells(parts, reach).alias("other")
    return own.join(other, linked, "semi").drop("cell").distinct()
