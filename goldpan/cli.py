"""Command-line interface. Run ``python -m goldpan <job> ...``, or pass ``goldpan/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any

from goldpan.jobs.clustering import ALGORITHMS, run_fitted_report, run_kmeans_report
from goldpan.jobs.ingest import LOADERS, run_ingest
from goldpan.jobs.itemsets import run_itemset_report
from goldpan.jobs.predictions import (
    PREDICTORS,
    run_blend,
    run_evaluation,
    run_predictions,
)
from goldpan.jobs.survey import (
    run_count_report,
    run_partition_report,
    run_salary_report,
)
from goldpan.operators.itemsets.mining import METHODS
from goldpan.operators.text import TFIDF, WORD_COUNTS
from goldpan.queries.catalog import ANALYSES, run_analysis
from goldpan.session import get_session

# Job parameters after the SparkSession become positional CLI arguments, or options if they have a default.
JOBS: dict[str, Callable[..., Any]] = {
    "survey-counts": run_count_report,
    "survey-partitions": run_partition_report,
    "survey-salaries": run_salary_report,
    "predict": run_predictions,
    "blend": run_blend,
    "evaluate": run_evaluation,
    "itemsets": run_itemset_report,
    "kmeans": run_kmeans_report,
    "cluster": run_fitted_report,
    "ingest": run_ingest,
    "analyze": run_analysis,
}

# Jobs that return a short summary to print to stdout.
PRINTED_JOBS = {"predict", "blend", "evaluate", "ingest"}

ARGUMENTS: dict[str, dict[str, Any]] = {
    "algorithm": {"choices": list(ALGORITHMS), "help": "k-means or bisecting k-means"},
    "analysis": {
        "choices": list(ANALYSES),
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "dataset": {"choices": list(LOADERS)},
    "feature": {"choices": [WORD_COUNTS, TFIDF], "help": "word counts or TF-IDF"},
    "iterations": {"type": int},
    "k": {"type": int, "help": "number of clusters"},
    "method": {"choices": METHODS},
    "model": {"choices": list(PREDICTORS)},
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields (one task per file)",
    },
    "numbered": {
        "action": "store_true",
        "help": "each line starts with its document id and a tab",
    },
    "support": {"type": int, "help": "the fewest baskets that must hold a set"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="goldpan", description="Data mining on PySpark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_options = ARGUMENTS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", default=parameter.default, **arg_options
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    result = JOBS[job_name](get_session(), **args)
    if job_name in PRINTED_JOBS:
        print(result)
