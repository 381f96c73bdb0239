"""Star schema for the sales dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, year

from coverledger.concurrency import run_concurrently
from coverledger.errors import ReconciliationError
from coverledger.functions.money import sum_or_zero
from coverledger.functions.names import hex_digest
from coverledger.functions.periods import fiscal_year, month_label, month_start
from coverledger.functions.segments import upper_segment
from coverledger.operators.attributes import modal_attributes
from coverledger.operators.filters import filter_sales_not_null
from coverledger.operators.joins import join_lookup
from coverledger.operators.metrics import policy_count
from coverledger.operators.schema import require_columns
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

_GRAIN = ("month_start", "d_branch", "rm_code", "segment", "biz_type")
_AMOUNT_COLUMNS = {
    "gross_premium": "gross_premium",
    "payin": "payin_amount",
    "payout": "payout_amount",
}
_DIMENSION_KEYS = {
    "dim_month": "month_key",
    "dim_branch": "branch_key",
    "dim_rm": "rm_key",
}
_FACT_TABLE = "fact_monthly_sales"


def build_star_schema(policies: DataFrame) -> dict[str, DataFrame]:
    """Build the monthly fact table and its three dimensions, keyed by table name.

    Surrogate keys are derived from the natural keys, including nulls, so they need no lookup and
    are stable across runs.
    """
    sales = filter_sales_not_null(policies, "start_date_a").withColumns(
        {"month_start": month_start("start_date_a"), "segment": upper_segment()}
    )
    grouped = sales.groupBy(*_GRAIN, "d_region", "rm_name").agg(
        count("*").alias("rows"),
        policy_count(),
        *(F.sum(source).alias(name) for name, source in _AMOUNT_COLUMNS.items()),
    )
    base = materialize(grouped)

    month_key = (year("month_start") * 100 + month("month_start")).alias("month_key")
    branch_key = hex_digest("d_branch").alias("branch_key")
    rm_key = hex_digest("rm_code").alias("rm_key")
    months = base.select("month_start").distinct()
    facts = base.groupBy(*_GRAIN).agg(
        F.sum("nop").alias("nop"),
        *(sum_or_zero(name).alias(name) for name in _AMOUNT_COLUMNS),
    )
    return {
        "dim_month": months.select(
            month_key,
            "month_start",
            month_label("month_start").alias("month_label"),
            fiscal_year("month_start").alias("fiscal_year"),
        ),
        "dim_branch": modal_attributes(base, "d_branch", ["d_region"], "rows").select(
            branch_key, "*"
        ),
        "dim_rm": modal_attributes(base, "rm_code", ["rm_name"], "rows").select(
            rm_key, "*"
        ),
        _FACT_TABLE: facts.select(
            month_key,
            branch_key,
            rm_key,
            "segment",
            "biz_type",
            "nop",
            *_AMOUNT_COLUMNS,
        ),
    }


def check_referential_integrity(tables: dict[str, DataFrame]) -> None:
    """Raise ``ReconciliationError`` unless each fact row matches exactly one row per dimension."""
    keys = [col(key).cast("string") for key in _DIMENSION_KEYS.values()]
    key_occurrences = tables[_FACT_TABLE].unpivot(
        [lit(0).alias("members")], keys, "dimension", "key"
    )
    for table, key in _DIMENSION_KEYS.items():
        dimension_keys = tables[table].select(lit(1), lit(key), col(key).cast("string"))
        key_occurrences = key_occurrences.union(dimension_keys)
    violation = (
        key_occurrences.groupBy("dimension", "key")
        .agg(F.sum("members").alias("members"))
        .filter(col("members") != 1)
        .first()
    )
    if violation:
        raise ReconciliationError(
            f"{violation.dimension} {violation.key} has {violation.members} dimension rows instead of 1"
        )


def join_dimensions(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the dimension attributes onto the fact table."""
    joined = tables[_FACT_TABLE]
    for table, key in _DIMENSION_KEYS.items():
        joined = join_lookup(joined, tables[table], [key], keys_in=tables[_FACT_TABLE])
    return joined.select(
        *_GRAIN, "d_region", "rm_name", "fiscal_year", "nop", *_AMOUNT_COLUMNS
    )


def publish_star(policies: DataFrame, output_dir: str) -> JobResult:
    """Write the dashboard's fact and dimension tables, replacing all four atomically."""
    require_columns(
        policies,
        (
            *_GRAIN[1:],
            "start_date_a",
            "d_region",
            "rm_name",
            "nop",
            *_AMOUNT_COLUMNS.values(),
        ),
    )
    spark = policies.sparkSession
    star_schema = build_star_schema(policies)
    with OutputFolder(spark, output_dir).publish() as version:
        written = run_concurrently(
            spark, lambda name: version.write(name, star_schema[name]), star_schema
        )
        tables = dict(zip(star_schema, written, strict=True))
        check_referential_integrity(tables)
    return JobResult.counting_rows(version.path, join_dimensions(tables))


def dashboard_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's star schema and return the facts joined to their dimensions."""
    policies = scan_table(spark, data_dir, "policy_facts")
    return publish_star(policies, new_scratch_path(spark, "star")).table
