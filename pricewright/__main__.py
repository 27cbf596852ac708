"""Command-line interface: ``python -m pricewright price | job | jobs``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.catalog import jobs
from pricewright.models.boosting import BoostingParams
from pricewright.models.tasks import DEFAULT_WEIGHTING, WEIGHTINGS
from pricewright.plans.common import result_table, run_and_save
from pricewright.plans.end_to_end import PricingSettings, run_pricing
from pricewright.session import build_session
from pricewright.sources.inputs import Inputs

MAX_DISPLAY_ROWS = 30


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricewright", description="From invoice lines to recommended prices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    defaults = PricingSettings()

    price_parser = subparsers.add_parser(
        "price", help="run everything, from CSV exports to prices and reports"
    )
    price_parser.add_argument(
        "paths", nargs="+", help="CSV files, folders or glob patterns"
    )
    price_parser.add_argument(
        "--output", required=True, help="folder for the result tables"
    )
    price_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="prepare the features anew even if they are saved",
    )
    price_parser.add_argument(
        "--test-year",
        type=int,
        default=defaults.test_year,
        help="year on which the models are judged",
    )
    price_parser.add_argument(
        "--large-order-units",
        type=float,
        default=defaults.large_order_units,
        help="least bulk order",
    )
    price_parser.add_argument(
        "--customers",
        type=int,
        default=defaults.n_customers,
        help="leading customers to price",
    )
    price_parser.add_argument(
        "--products",
        type=int,
        default=defaults.n_products,
        help="leading products to price",
    )
    price_parser.add_argument(
        "--trees",
        type=int,
        default=defaults.boosting.max_rounds,
        help="most trees per model",
    )
    price_parser.add_argument(
        "--weighting",
        choices=WEIGHTINGS,
        default=DEFAULT_WEIGHTING,
        help="of sales against rejections",
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of input tables"
    )
    job_parser.add_argument(
        "name", choices=jobs(), metavar="name", help="as listed by the jobs command"
    )
    job_parser.add_argument(
        "--data", help="folder with invoice_lines.parquet and the other input tables"
    )
    job_parser.add_argument(
        "--features", help="saved feature table to start from, instead of the raw lines"
    )
    job_parser.add_argument(
        "--models", help="saved models to use, instead of response_trees.parquet"
    )
    job_parser.add_argument(
        "--output",
        help="folder for the result tables; without it the result is only shown",
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _run_pricing_command(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    settings = PricingSettings(
        test_year=options.test_year,
        large_order_units=options.large_order_units,
        n_customers=options.customers,
        n_products=options.products,
        boosting=BoostingParams(
            max_rounds=options.trees, success_weighting=options.weighting
        ),
    )
    run_pricing(spark, options.paths, options.output, settings, options.rebuild)
    report_names = "metrics", "top_recommendations", "feature_importance"
    return [result_table(spark, options.output, name).read() for name in report_names]


def _run_job_command(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    job = jobs()[options.name]
    inputs = Inputs(options.data, options.features, options.models)
    return [
        (
            run_and_save(spark, job, inputs, options.output)
            if options.output
            else job(spark, inputs)
        )
    ]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a preview of its results."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    for result_df in (
        _run_pricing_command if options.command == "price" else _run_job_command
    )(spark, options):
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


if __name__ == "__main__":
    main()
