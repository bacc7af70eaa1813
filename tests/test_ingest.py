"""Tests for idempotent ingestion and strict CSV parsing. The malformed lines are synthetic."""

from pyspark.sql.functions import col

from goldpan.functions.parsing import parse_csv_line
from goldpan.jobs.ingest import BasketLoader, CorpusLoader, LoadSummary, SurveyLoader
from goldpan.sources.schemas import SURVEY_FIELDS
from tests.support import assert_rows, table


def upload_table(spark, **files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, rows, "file_name string, line_no bigint, raw_line string")


def test_csv_grammar(spark):
    cases = {
        "": [""],
        "a, b,": ["a", " b", ""],
        '"",""""': ["", '"'],
        '"a,""b""",\\,': ['a,"b"', "\\", ""],
        '"\U0001f600\n",x': ["\U0001f600\n", "x"],
        '"' + 'x""' * 50_000 + '"' + "," * 50_000: ['x"' * 50_000] + [""] * 50_000,
        **dict.fromkeys(['"', '"""', 'a"', '"a" ', ' "a"', '"a"b,c', 'a,"b']),
    }
    assert_rows(
        table(spark, zip(cases), "line string").select(
            "line", parse_csv_line(col("line"))
        ),
        cases.items(),
    )


def test_survey_lines_are_fully_loaded_or_quarantined(spark, tmp_path):
    header = ",".join(SURVEY_FIELDS)
    values = [str(n) for n in range(129)]
    lines = upload_table(
        spark, good=[header, ",".join(values), "cut,short"], bad=["no header"]
    )
    assert SurveyLoader(spark, str(tmp_path)).load(lines) == LoadSummary(
        records=1, quarantined=3
    )

    loader = SurveyLoader(spark, str(tmp_path))
    assert loader.load(lines) == LoadSummary(records=0, quarantined=0)
    assert_rows(loader.records(), [("good", 2, *values, 129)])
    rejected = [("good", 1, header, "header"), ("good", 3, "cut,short", "malformed")]
    assert_rows(loader.quarantine(), [*rejected, ("bad", 1, "no header", "bad_file")])


def test_basket_pairs_are_deduplicated_across_loads(spark, tmp_path, any_limits):
    loader = BasketLoader(spark, str(tmp_path))
    duplicate_lines = ["1,a"] * 20
    loader.load(upload_table(spark, z=duplicate_lines))
    assert loader.load(
        upload_table(spark, z=duplicate_lines, a=['"1",a', "1,b"])
    ) == LoadSummary(records=1, quarantined=1)
    assert_rows(loader.records(), [("z", 1, "1", "a"), ("a", 2, "1", "b")])


def test_document_ids_are_stable_across_loads(spark, tmp_path):
    loader = CorpusLoader(spark, str(tmp_path))
    loader.load(upload_table(spark, m=["one", ""]))
    for _ in range(2):
        loader.load(upload_table(spark, m=["one", ""], a=["two words"]))
    assert_rows(
        loader.records().select("doc_id", "text", "n_tokens"),
        [(0, "one", 1), (1, "", 0), (2, "two words", 2)],
    )
