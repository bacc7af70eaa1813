"""End-to-end tests for the readers, writers and CLI, from input files to exact report text."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from goldpan.cli import main
from goldpan.jobs.clustering import run_fitted_report, run_kmeans_report
from goldpan.jobs.predictions import run_predictions
from goldpan.plans.limits import MAX_TASK_ROWS
from goldpan.sources import readers, writers
from goldpan.sources.schemas import BASKET_SCHEMA, CORPUS_SCHEMA, RATING_SCHEMA
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows, settings, table, read_output_text

SURVEY = [
    ("Aland", '"1,000"', "Monthly"),
    ("Aland", "100", "Weekly"),
    ("Aland", "NA", "Yearly"),
    ('"Borel, Rep. of"', "0", "Yearly"),
    ('"Borel, Rep. of"', "0.00", "NA"),
    ('"Borel, Rep. of"', '"50,000.25"', "Yearly"),
    ("Côte", '"3,000,000,000"', "Yearly"),
    ("Cz", "7.9", "NA"),
    ('"The ""Isles"""', "-3e10", "NA"),
    ("", "", "NA"),
]
TRAIN = {"u1": "551--", "u2": "44252", "u3": "12541", "u4": "--4--", "u5": "1-5--"}
TEST = ["u9,z,3", "u1,d,5", "u1,z,2", "u4,a,1", "u5,b,3", "u5,e,5", "u9,a,3"]


@pytest.fixture
def file(tmp_path):
    def write_file(name, lines, end="\n"):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes("".join(line + end for line in lines).encode())
        return str(path)

    return write_file


@pytest.fixture
def out(spark, tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def survey_file(file):
    def format_line(country, salary, salary_type):
        return ",".join(
            ["x"] * 3
            + [country]
            + ['"y, z"'] * 48
            + [salary, salary_type]
            + ["NA"] * 75
        )

    return file(
        "survey.csv",
        [
            format_line("Country", "Salary", "SalaryType"),
            *(format_line(*row) for row in SURVEY),
        ],
    )


@pytest.fixture
def rating_files(file):
    header = "user,business,stars"
    rows = [
        f"{user},{item},{r}"
        for user, row in TRAIN.items()
        for item, r in zip("abcde", row)
        if r != "-"
    ]
    return file("train.csv", [header, *rows, header, "u1,a,7", "cut"]), file(
        "test.csv", [header, *TEST, ",a,1"]
    )


def test_count_report(survey_file, out):
    main(["survey-counts", survey_file, out])
    expected = [
        "Total,8",
        '"Aland",2',
        '"Borel, Rep. of",2',
        '"Cz",1',
        '"Côte",1',
        '"NA",1',
        '"The ""Isles""",1',
    ]
    assert read_output_text(out).splitlines() == expected


def test_salary_report_overwrites_existing_report(survey_file, out):
    main(["survey-counts", survey_file, out])
    main(["survey-salaries", survey_file, out])
    assert read_output_text(out).splitlines() == [
        '"Aland",2,5200,12000,8600.00',
        '"Borel, Rep. of",2,0,50000,25000.13',
        '"Cz",1,7,7,7.90',
        '"Côte",1,2147483647,2147483647,3000000000.00',
        '"The ""Isles""",1,-2147483648,-2147483648,-30000000000.00',
    ]


def test_partition_report(spark, survey_file, out):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        main(["survey-partitions", survey_file, out])
    (input_label, *input_counts), (hash_label, *hash_counts) = (
        line.split(",") for line in read_output_text(out).splitlines()
    )
    assert (input_label, hash_label) == ("standard", "partition")
    assert len(input_counts) > 2 and len(hash_counts) == 2
    assert sum(map(int, input_counts)) == sum(map(int, hash_counts)) == 8


def test_refuses_to_overwrite_non_report_paths(spark, survey_file, out, file, tmp_path):
    spark.range(3).write.csv(other_output := str(tmp_path / "other"))
    main(["survey-salaries", survey_file, out])
    file("out/notes.txt", ["added by hand"])
    paths_before = sorted(tmp_path.rglob("*"))
    for path in (survey_file, str(tmp_path), other_output, out):
        with pytest.raises(FileExistsError):
            main(["survey-salaries", survey_file, path])
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_overwrite_backs_up_report_and_failed_write_preserves_output(
    spark, out, tmp_path
):
    def write_report(line_expr):
        writers.write_count_report(
            spark.range(1).selectExpr("id AS line_no", f"{line_expr} AS line"), out
        )

    write_report("'first'")
    write_report("'second'")
    with pytest.raises(PySparkException):
        write_report("CAST(raise_error('lost') AS string)")
    assert read_output_text(out) == "second\n"
    assert [
        read_output_text(backup_dir)
        for backup_dir in (tmp_path / "out.earlier").iterdir()
    ] == ["first\n"]


def test_rejects_survey_file_with_wrong_field_count(rating_files, out):
    with pytest.raises(ValueError, match="3 fields"):
        main(["survey-counts", rating_files[0], out])


def test_analyze_runs_query_by_name(spark, data_dir, out):
    main(["analyze", "rating_split_audit", data_dir, out])
    assert_rows(spark.read.parquet(out).select("split"), [("train",), ("test",)])


@pytest.mark.parametrize(
    ("model", "neighbor_based", "bands", "rmse"),
    [
        ("item", [1.916667, -0.25], [3, 2, 1, 0, 1], 2.272710),
        ("user", [2.4, 1.4], [4, 1, 1, 1, 0], 1.721310),
    ],
)
def test_predictions(spark, rating_files, out, model, neighbor_based, bands, rmse):
    result = run_predictions(spark, model, *rating_files, out)
    pairs, predictions = zip(
        *(line.rsplit(",", 1) for line in read_output_text(out).splitlines())
    )
    assert list(pairs) == sorted(line[:-2] for line in TEST)
    expected = [5.0, 3.427083, 3.3125, *neighbor_based, 2.96875, 3.1875]
    assert list(map(float, predictions)) == pytest.approx(expected, abs=1e-6)
    assert result.rejected == {"training": 2, "test": 1}
    assert list(result.error_bands.values()) == bands and result.rmse == pytest.approx(
        rmse, abs=1e-6
    )


def test_als_predictions_span_one_to_six_and_metrics_match_evaluate(
    rating_files, out, capsys
):
    main(["predict", "als", *rating_files, out])
    predict_output = capsys.readouterr().out.splitlines()
    main(["evaluate", rating_files[1], out])
    evaluate_output = capsys.readouterr().out.splitlines()
    predictions = [
        float(line.split(",")[2]) for line in read_output_text(out).splitlines()
    ]
    assert (len(predictions), min(predictions), max(predictions)) == (7, 1.0, 6.0)
    assert (
        predict_output[2].startswith(">=0 and <1: ")
        and evaluate_output[:-1] == predict_output[1:-1]
    )
    assert float(evaluate_output[-1].split()[1]) == pytest.approx(
        float(predict_output[-1].split()[1])
    )


@pytest.mark.parametrize("task_rows", [2, 1000])
def test_itemset_report(spark, file, out, task_rows):
    baskets = ["abc", "abc", "abcd", "ab", "aad", "e"]
    path = file(
        "baskets.csv",
        [f"{n},{item},ignored" for n, basket in enumerate(baskets) for item in basket]
        + ["9"],
    )
    with settings(
        spark,
        {
            MAX_TASK_ROWS: task_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        main(["itemsets", path, "2", out])
    assert (
        read_output_text(out)
        == "(a), (b), (c), (d)\n\n(a, b), (a, c), (a, d), (b, c)\n\n(a, b, c)\n\n"
    )


@pytest.mark.parametrize(
    ("job", "letter", "name"),
    [
        ("kmeans", "W", "K-Means"),
        ("cluster", "K", "K-Means"),
        ("cluster", "B", "Bisecting K-Means"),
    ],
)
def test_cluster_report_is_valid_json(file, out, job, letter, name):
    tea = 'tea tea tea "milk" "milk"'
    fish = "fish fish fish rice\\ rice\\"
    main(
        [
            job,
            file("texts.txt", [tea, fish, f"{tea} tea", f"{fish} fish", fish]),
            letter,
            "2",
            "5",
            out,
        ]
    )
    report = json.loads(read_output_text(out))
    assert (
        list(report) == ["algorithm", "WSSE", "clusters"]
        and report["algorithm"] == name
    )
    assert [list(cluster) for cluster in report["clusters"]] == [
        ["id", "size", "error", "terms"]
    ] * 2
    assert [cluster["id"] for cluster in report["clusters"]] == [1, 2]
    summaries = sorted(
        (cluster["size"], cluster["terms"]) for cluster in report["clusters"]
    )
    assert summaries == [(2, ["tea", '"milk"']), (3, ["fish", "rice\\"])]
    assert report["WSSE"] == pytest.approx(
        sum(cluster["error"] for cluster in report["clusters"])
    )


@pytest.mark.parametrize("job", [run_kmeans_report, run_fitted_report])
def test_rejects_unknown_feature_or_algorithm_code(spark, out, job):
    with pytest.raises(ValueError, match="Unknown"):
        job(spark, "never read", "X", 2, 5, out)


def test_csv_round_trip_preserves_edge_case_strings(spark, out):
    pairs = [
        (first, second) for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS
    ]
    writers.write_csv(
        table(spark, pairs, BASKET_SCHEMA).repartition(
            len(EDGE_CASE_STRINGS), "basket_id"
        ),
        out,
        header=False,
    )
    assert_rows(readers.read_basket_pairs(spark, out, multiline=True), pairs)

    ratings = [(*pair, "4") for pair in pairs]
    writers.write_csv(
        table(spark, ratings, RATING_SCHEMA), f"{out}-ratings", header=True
    )
    assert_rows(readers.read_ratings(spark, f"{out}-ratings", multiline=True), ratings)


def test_lines_are_numbered_across_splits_and_files(spark, file, tmp_path):
    lines_a = [f"line {n}" if n % 7 else "" for n in range(400)]
    lines_b = ["x", " ", "x"]
    file("texts/b.txt", lines_b, end="\r\n")
    file("texts/a.txt", lines_a)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines = readers.read_lines(spark, str(tmp_path / "texts"))
        corpus = readers.read_corpus(spark, str(tmp_path / "texts"))
    assert_rows(
        lines.filter(col("file_name").endswith("a.txt")).drop("file_name"),
        enumerate(lines_a, 1),
    )
    assert_rows(corpus, enumerate(lines_a + lines_b))


def test_numbered_corpus_round_trip_preserves_ids(spark, out):
    writers.write_corpus(
        table(spark, [(-4, "a\tb\r\nc"), (9, None), (2**40, "")], CORPUS_SCHEMA), out
    )
    assert_rows(
        readers.read_corpus(spark, out, numbered=True),
        [(-4, "a\tb  c"), (9, None), (2**40, "")],
    )


def test_ingest_loads_only_new_files(file, out, tmp_path, capsys):
    file("uploads/1.csv", ["u,i,r", "a,b,4", "a,b,nine"])
    main(["ingest", "ratings", str(tmp_path / "uploads"), out])
    file("uploads/2.csv", ["u,i,r", "c,d,1", "e,f,2"])
    main(["ingest", "ratings", str(tmp_path / "uploads"), out])
    summaries = [
        "LoadSummary(records=1, quarantined=2)",
        "LoadSummary(records=2, quarantined=1)",
    ]
    assert capsys.readouterr().out.splitlines() == summaries
