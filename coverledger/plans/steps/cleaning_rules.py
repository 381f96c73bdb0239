"""Profile column rules by listing each distinct input with its result and row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from coverledger.functions import (
    cells,
    efficiency,
    money,
    names,
    policy_fields,
    segments,
)
from coverledger.plans.expenses.layout import EXPENSE_HEADERS
from coverledger.plans.policies import rules
from coverledger.sources.sheets import extract_staged_columns
from coverledger.sources.tables import scan_table


def profile_rule(df: DataFrame, rule: Column, *input_cols: str) -> DataFrame:
    """Return each distinct input combination with the rule's ``result`` and a ``row_count``."""
    return df.groupBy(*input_cols).agg(
        rule.alias("result"), count("*").alias("row_count")
    )


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "policy_exports")


def _read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "policy_facts")


def _read_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_staged_columns(
        scan_table(spark, data_dir, "expense_sheets"), EXPENSE_HEADERS
    )


def trace_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile branch name cleaning in the expense sheets."""
    rule = cells.clean_text("actual_branch")
    return profile_rule(_read_expenses(spark, data_dir), rule, "actual_branch")


def trace_coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coercion of expense sheet headcounts to integers."""
    return profile_rule(
        _read_expenses(spark, data_dir), cells.coerce_int("no_of_emp"), "no_of_emp"
    )


def trace_coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coercion of expense sheet rents to amounts; unparseable values become 0."""
    return profile_rule(
        _read_expenses(spark, data_dir), cells.coerce_amount("rent"), "rent"
    )


def trace_parse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile month parsing in the expense sheets."""
    rule = cells.parse_month("month_period")
    return profile_rule(_read_expenses(spark, data_dir), rule, "month_period")


def trace_strict_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rounding of valid exported pay-in amounts to two decimal places."""
    valid_exports = _read_exports(spark, data_dir).filter(
        ~cells.is_bad_amount("payin_amount")
    )
    return profile_rule(
        valid_exports, cells.strict_amount("payin_amount"), "payin_amount"
    )


def trace_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile start date parsing in the policy exports."""
    return profile_rule(
        _read_exports(spark, data_dir), cells.parse_date("start_date"), "start_date"
    )


def trace_normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the normalization of case numbers altered by spreadsheet formatting."""
    return profile_rule(
        _read_exports(spark, data_dir), policy_fields.normalize_id("c_no"), "c_no"
    )


def trace_stringify_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which instalment numbers are treated as missing."""
    return profile_rule(
        _read_exports(spark, data_dir), policy_fields.stringify_id("inst_no"), "inst_no"
    )


def trace_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the composite key built from exported case and instalment numbers."""
    return profile_rule(
        _read_exports(spark, data_dir), rules.policy_key(), "c_no", "inst_no"
    )


def trace_fill_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the filling of blank third-party expiry dates for a loader that rejects nulls."""
    rule = cells.fill_blank("tp_expiry_date")
    return profile_rule(_read_policies(spark, data_dir), rule, "tp_expiry_date")


def trace_add_load_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the addition of the load marker that flags policy numbers as text."""
    rule = policy_fields.add_load_marker("policy_no")
    return profile_rule(_read_policies(spark, data_dir), rule, "policy_no")


def trace_strip_load_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the removal of the load marker from prepared keys."""
    prepared = rules.prepare_policies(
        _read_exports(spark, data_dir).filter(~rules.has_bad_amount())
    )
    return profile_rule(prepared, policy_fields.strip_load_marker("pk"), "pk")


def trace_recode_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which exported RM codes are mapped to the direct sales code."""
    rule = policy_fields.recode_direct("rm_code")
    return profile_rule(_read_exports(spark, data_dir), rule, "rm_code")


def trace_null_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which exported third-party expiry dates are placeholders that become null."""
    rule = policy_fields.null_placeholders("tp_expiry_date")
    return profile_rule(_read_exports(spark, data_dir), rule, "tp_expiry_date")


def trace_zero_nop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which exported ``nop`` values count as a policy."""
    return profile_rule(
        _read_exports(spark, data_dir), policy_fields.zero_nop("nop"), "nop"
    )


def trace_stamp_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the load date assigned to each export file's rows."""
    rule = policy_fields.stamp_load_date(rules.DEFAULT_LOAD_DATE)
    return profile_rule(_read_exports(spark, data_dir), rule, "source_file")


def trace_row_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile retention for each pay-in and pay-out pair; the result is null if either is null."""
    rule = money.row_retention()
    return profile_rule(
        _read_policies(spark, data_dir), rule, "payin_amount", "payout_amount"
    )


def trace_upper_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which segment spellings normalize to the same value."""
    return profile_rule(
        _read_policies(spark, data_dir), segments.upper_segment(), "segment"
    )


def trace_validate_pincode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile postal code format validation."""
    rule = policy_fields.validate_pincode("pincode")
    return profile_rule(_read_policies(spark, data_dir), rule, "pincode")


def trace_safe_branch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how branch names are sanitized for use in output names."""
    return profile_rule(
        _read_policies(spark, data_dir), names.safe_branch_name("d_branch"), "d_branch"
    )


def trace_efficiency_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile efficiency for each retention and salary pair in the manually maintained sheet."""
    input_cols = ("retention", "overall_salary")
    sheet = scan_table(spark, data_dir, "rm_report_rows")
    return profile_rule(sheet, efficiency.efficiency_ratio(*input_cols), *input_cols)


def trace_efficiency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the band assigned to each efficiency ratio in the manually maintained sheet."""
    with_efficiency = scan_table(spark, data_dir, "rm_report_rows").withColumn(
        "efficiency", efficiency.efficiency_ratio("retention", "overall_salary")
    )
    return profile_rule(
        with_efficiency, efficiency.efficiency_band("efficiency"), "efficiency"
    )
