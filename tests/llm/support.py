"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

LONG_TEXT = "\n".join(
    " ".join(f"w{line * word % 977}" for word in range(300)) for line in range(1, 201)
)

# Longer than the chunk of text that a task processes at once.
HUGE_TEXT = "\n".join([LONG_TEXT] * 15)

# Null, duplicate and negative ids; null, blank, duplicate, unusual and long texts; and one exact duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "The same few words stand in several of these rows, and fill a line."),
    (4, "The same few words stand in several of these rows, and fill a line."),
    (4, "Another text under a used id"),
    (None, "The same few words stand in several of these rows, and fill a line."),
    (None, "A text without an id"),
    (None, None),
    (-7, "  ÉCOLE école école ΟΔΟΣ 😀 語 \x00 ▁mark no\xa0break <s> <|endoftext|> "),
    (8, "12345 !!!"),
    (9, "word"),
    (10, LONG_TEXT),
    (11, "a" * 5000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key line content count size length at rank words terms digest host fingerprint spans ids decoded found miss score "
    "lang_pred language prediction held_out trains n_tokens rows row leader samples pages _salt group draw copies "
    "bytes start offset weight weighed n_words n_features query term n"
).split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def random_text(rng: random.Random, n_words: int, vocabulary: int = 2000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def terms(text: str | None) -> list[bytes]:
    """Tokenize ``text`` into runs of letters, digits and non-ASCII characters, lowercasing only ASCII letters."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
