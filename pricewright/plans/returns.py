"""Jobs that match returns to sales, classify them and reconcile the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.aggregates import line_value
from pricewright.operators import return_reports, returns
from pricewright.operators.ledger import LEDGER_COLUMNS
from pricewright.operators.running import add_row_numbers
from pricewright.plans.common import CLEAN_COLUMNS, load_ledger, report, result_table
from pricewright.rules import PAIR_KEYS, TIME_ORDER
from pricewright.sources import inputs
from pricewright.sources.inputs import DataDir
from pricewright.sources.scratch import scratch_scope


@report
def match_returns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each return to the earlier sale it most likely reverses."""
    return load_ledger(spark, data_dir).matches.select(
        "neg_id", "pos_id", "delta_hours", "return_ratio"
    )


def classify_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each cleaned line as a sale, price rejection, quality return or other return, with any sale it removes."""
    ledger = load_ledger(spark, data_dir)
    return returns.classify_events(ledger.clean, ledger.matches)


@report
def return_reasons(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the business reason and value of each return."""
    ledger = load_ledger(spark, data_dir)
    with_reasons = returns.add_return_reasons(ledger.clean, ledger.matches)
    return with_reasons.select(
        "line_id",
        *PAIR_KEYS,
        "pos_id",
        "return_reason",
        line_value().alias("returned_value"),
    )


def curate_transactions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Filter returns unrelated to price, and their matched sales, out of the cleaned lines."""
    return load_ledger(spark, data_dir, CLEAN_COLUMNS).curated


@report
def return_candidate_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the candidate sales for each return as a measure of match ambiguity."""
    return return_reports.count_match_candidates(load_ledger(spark, data_dir))


@report
def returned_sales_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each returned sale's over-returns and the demand lost by removing it."""
    return return_reports.summarise_returned_sales(load_ledger(spark, data_dir).matches)


@report
def return_reasons_by_product(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count sales and returns per product, with returns broken down by reason."""
    return return_reports.count_return_reasons_by_product(load_ledger(spark, data_dir))


@report
def return_rule_sensitivity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how the quick-return and full-return thresholds affect the labels and the curated ledger."""
    return return_reports.compute_rule_sensitivity(load_ledger(spark, data_dir))


@report
def preparation_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each month's raw invoice lines by data preparation outcome."""
    return return_reports.build_preparation_funnel(
        inputs.invoice_lines(spark, data_dir)
    )


def export_chronological(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write the curated ledger with chronological row numbers to files whose names sort in the same order."""
    table = result_table(spark, output, "chronological_ledger")
    with scratch_scope():
        curated = load_ledger(spark, data_dir, [*LEDGER_COLUMNS, "invoice"]).curated
        numbered = add_row_numbers(
            curated, [], TIME_ORDER, "row_no"
        ).sortWithinPartitions("row_no")
        return table.replace(
            numbered.select(
                "row_no",
                "line_id",
                "invoicedate",
                "invoice",
                *PAIR_KEYS,
                "quantity",
                "price",
            )
        )
