"""DuckDB SQL reference queries for the individual steps, excluding those that decode files."""

from coverledger.functions import sql_spec as sql
from coverledger.plans.branches.sql_spec import WEIGHTED_BRANCH_RANKING
from coverledger.plans.expenses import sql_spec as expenses
from coverledger.plans.intake.sql_spec import INBOX_MANIFEST
from coverledger.plans.policies import sql_spec as policies
from coverledger.plans.sales.sql_spec import RM_MONTHLY_METRICS
from coverledger.plans.staff import sql_spec as staff
from coverledger.plans.staff.efficiency_report import ATTRIBUTES, METRICS


def _build_profile_query(table: str, input_columns: str, result_expr: str) -> str:
    return f"SELECT {input_columns}, {result_expr} AS result, count(*) AS row_count FROM {table} GROUP BY ALL"


_EXPENSES = f"({expenses.NAMED_EXPENSE_CELLS})"
_VALID_PARSED_EXPORTS = f"(SELECT * FROM ({policies.PARSED_EXPORTS}) WHERE NOT is_bad)"
_EFFICIENCY = sql.efficiency("retention", "overall_salary")

TRACE_CLEAN_TEXT = _build_profile_query(
    _EXPENSES,
    "actual_branch",
    sql.strip_whitespace("coalesce(nullif(actual_branch, 'nan'), '')"),
)
TRACE_COERCE_INT = _build_profile_query(
    _EXPENSES, "no_of_emp", sql.parse_integer("no_of_emp")
)
TRACE_COERCE_AMOUNT = _build_profile_query(
    _EXPENSES, "rent", f"coalesce({sql.parse_amount('rent')}, 0)"
)
TRACE_PARSE_MONTH = _build_profile_query(
    _EXPENSES, "month_period", sql.month("month_period")
)
TRACE_STRICT_AMOUNT = _build_profile_query(
    f"policy_exports WHERE NOT {sql.bad_amount('payin_amount')}",
    "payin_amount",
    sql.parse_amount("payin_amount"),
)
TRACE_PARSE_DATES = _build_profile_query(
    "policy_exports", "start_date", sql.day("start_date")
)
TRACE_NORMALIZE_ID = _build_profile_query(
    "policy_exports", "c_no", sql.normalized_id("c_no")
)
TRACE_STRINGIFY_ID = _build_profile_query(
    "policy_exports", "inst_no", sql.id_text("inst_no")
)
TRACE_COMPOSITE_KEY = _build_profile_query(
    "policy_exports",
    "c_no, inst_no",
    f"{sql.normalized_id('c_no')} || {sql.id_text('inst_no')}",
)
TRACE_FILL_BLANK = _build_profile_query(
    "policy_facts", "tp_expiry_date", "concat(tp_expiry_date)"
)
TRACE_ADD_LOAD_MARKER = _build_profile_query(
    "policy_facts", "policy_no", "coalesce('~' || nullif(policy_no, ''), '')"
)
TRACE_STRIP_LOAD_MARKER = _build_profile_query(
    f"(SELECT {policies.MARKED_COLUMNS} FROM {_VALID_PARSED_EXPORTS})",
    "pk",
    "replace(pk, '~', '')",
)
TRACE_RECODE_DIRECT = _build_profile_query(
    "policy_exports", "rm_code", "if(rm_code = 'DIRECT', '0', rm_code)"
)
TRACE_NULL_PLACEHOLDERS = _build_profile_query(
    "policy_exports",
    "tp_expiry_date",
    "if(tp_expiry_date IN ('', 'blank', 'empty'), NULL, tp_expiry_date)",
)
TRACE_ZERO_NOP = _build_profile_query(
    "policy_exports", "nop", f"if({sql.is_missing('nop')}, NULL, 0)"
)
TRACE_STAMP_LOAD_DATE = _build_profile_query(
    "policy_exports", "source_file", "DATE '2026-03-01'"
)
TRACE_ROW_RETENTION = _build_profile_query(
    "policy_facts",
    "payin_amount, payout_amount",
    "CAST(payin_amount - payout_amount AS DECIMAL(18, 2))",
)
TRACE_UPPER_SEGMENT = _build_profile_query("policy_facts", "segment", "upper(segment)")
TRACE_VALIDATE_PINCODE = _build_profile_query(
    "policy_facts", "pincode", sql.VALID_PINCODE
)
TRACE_SAFE_BRANCH_NAME = _build_profile_query(
    "policy_facts", "d_branch", r"regexp_replace(d_branch, '[/\\ ]', '_', 'g')"
)
TRACE_EFFICIENCY_RATIO = _build_profile_query(
    "rm_report_rows", "retention, overall_salary", _EFFICIENCY
)
TRACE_EFFICIENCY_BAND = _build_profile_query(
    f"(SELECT {_EFFICIENCY} AS efficiency FROM rm_report_rows)",
    "efficiency",
    sql.band("efficiency"),
)

TRACE_SCAN_TABLE = "SELECT * FROM policy_facts"
TRACE_DISCOVER_INPUTS = f"""
    SELECT file_id, file_path, manifest.* EXCLUDE (file_id)
    FROM ({INBOX_MANIFEST}) AS manifest JOIN inbox_files USING (file_id)"""
TRACE_CONTROL_TOTALS = f"""
    SELECT d_branch, count(*) FILTER (ok) AS records, count(*) FILTER (NOT ok) AS rejected_records,
        coalesce(sum(gross_premium) FILTER (ok), 0) AS total_premium,
        coalesce(sum(payin_amount) FILTER (ok), 0) AS total_payin,
        coalesce(sum(payout_amount) FILTER (ok), 0) AS total_payout,
        coalesce(sum(payin_amount - payout_amount) FILTER (ok), 0) AS total_retention
    FROM (SELECT *, NOT bool_or(is_bad) OVER (PARTITION BY source_file) AS ok
        FROM ({policies.PARSED_EXPORTS}))
    GROUP BY 1"""
TRACE_POLICY_PREP = f"""
    SELECT e.* EXCLUDE (received_at) REPLACE (
            m.c_no AS c_no, m.inst_no AS inst_no, m.policy_no AS policy_no,
            m.start_date AS start_date, m.expiry_date AS expiry_date,
            m.tp_expiry_date AS tp_expiry_date, m.gross_premium AS gross_premium,
            m.payin_amount AS payin_amount, m.payout_amount AS payout_amount, m.nop AS nop),
        pk, CAST(m.payin_amount - m.payout_amount AS DECIMAL(18, 2)) AS retention,
        '2026-03-01' AS entry_date_db
    FROM policy_exports AS e JOIN (
        SELECT row_id, {policies.MARKED_COLUMNS}, gross_premium, payin_amount, payout_amount, nop
        FROM {_VALID_PARSED_EXPORTS}
    ) AS m USING (row_id)"""
_CLEANED_COLUMNS = ", ".join(
    [
        *(
            f"nullif(replace({name}, '~', ''), '') AS {name}"
            for name in (
                "c_no",
                "inst_no",
                "pk",
                "start_date",
                "expiry_date",
                "tp_expiry_date",
            )
        ),
        *(
            f"if({name} = 'DIRECT', '0', {name}) AS {name}"
            for name in ("rm_code", "ref_pos_code")
        ),
    ]
)
TRACE_POLICY_CLEAN = f"SELECT * REPLACE ({_CLEANED_COLUMNS}) FROM ({TRACE_POLICY_PREP})"
TRACE_UNMAPPED_HEADERS = f"""
    SELECT header, count(*) AS files
    FROM ({expenses.EXPENSE_HEADER_AUDIT}) WHERE finding = 'unmapped' GROUP BY 1"""
TRACE_RENAME_HEADERS = (
    f"SELECT * EXCLUDE (file_id, source_row, received_at) FROM {_EXPENSES}"
)
TRACE_CONFORM_SCHEMA = (
    f"SELECT * EXCLUDE (repair_maintenance_period) FROM ({TRACE_RENAME_HEADERS})"
)
TRACE_BRANCH_COST = (
    f"SELECT * EXCLUDE (file_id, source_row) FROM ({expenses.BRANCH_COST_CONVERT})"
)
TRACE_SINK_CSV = """
    SELECT nullif(cost_centre, '') AS cost_centre, nullif(employee_code, '') AS employee_code,
        nullif(rm_code, '') AS rm_code, nullif(employee_name, '') AS employee_name,
        nullif(month_period, '') AS month_period, dt_month_period, overall_salary
    FROM salary_data"""
TRACE_SINK_PER_SOURCE = (
    "SELECT source_file, count(*) AS row_count FROM policy_exports GROUP BY 1"
)
TRACE_SINK_REPORT = RM_MONTHLY_METRICS
TRACE_SPLIT_BY_BRANCH = "SELECT * FROM branch_targets"

TRACE_FILTER_DATE_RANGE = """
    SELECT * FROM policy_facts WHERE start_date_a BETWEEN DATE '2025-04-01' AND DATE '2025-10-31'"""
TRACE_FILTER_BIZ_TYPE = f"SELECT * FROM policy_facts WHERE {sql.IS_SALE}"
TRACE_FILTER_BRANCH = "SELECT * FROM policy_facts WHERE d_branch = 'Head Office'"
_BRANCH_MONTHS = f"""(
    SELECT d_branch, month_period, {sql.SALES_METRICS} FROM ({TRACE_FILTER_BIZ_TYPE}) GROUP BY ALL
)"""
TRACE_ACTIVE_POS = f"SELECT d_branch, month_period, active_pos FROM {_BRANCH_MONTHS}"
TRACE_POLICY_COUNT = f"SELECT d_branch, month_period, nop FROM {_BRANCH_MONTHS}"
TRACE_PREMIUM_TOTALS = (
    f"SELECT d_branch, month_period, gp, pii, po FROM {_BRANCH_MONTHS}"
)
TRACE_GROUP_RETENTION = f"SELECT d_branch, month_period, ret FROM {_BRANCH_MONTHS}"
_PREMIUM_BY_MONTH = ", ".join(
    f"sum(gp) FILTER (month_period = '{month}-25') AS gp_{month.lower()}_25"
    for month in ("Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct")
)
TRACE_CONDITIONAL_PIVOT = (
    f"SELECT d_branch, {_PREMIUM_BY_MONTH} FROM {_BRANCH_MONTHS} GROUP BY 1"
)
TRACE_SORT_BY_BRANCH = f"{RM_MONTHLY_METRICS} ORDER BY d_branch NULLS FIRST"
TRACE_PINCODE_ROLLUP = f"""
    SELECT upper(segment) AS segment, {sql.VALID_PINCODE} AS pincode,
        {sql.VALID_PINCODE} IS NOT NULL AS is_valid, count(*) AS row_count, count(nop) AS nop,
        sum(gross_premium) AS gross_premium
    FROM ({TRACE_FILTER_BIZ_TYPE}) GROUP BY 1, 2, 3"""
TRACE_DEDUP_KEEP_FIRST = """
    SELECT policy_no, * EXCLUDE (policy_no) FROM policy_facts
    QUALIFY row_number() OVER (PARTITION BY policy_no ORDER BY load_id) = 1"""
TRACE_SALARY_ROLLUP = f"WITH {staff.PAY_AND_SALES_ROLLUP_CTES} SELECT * FROM paid"
TRACE_FULL_JOIN_SALARY = f"""
    WITH {staff.PAY_AND_SALES_ROLLUP_CTES}
    SELECT employee_code, d_branch, sold.rm_code, rm_name, month_period, active_pos, nop, gp, pii,
        po, ret, cost_centre, paid.rm_code AS pay_rm_code, employee_name, total_salary
    FROM paid FULL JOIN sold USING (employee_code, month_period)"""
TRACE_COALESCE_JOIN_KEYS = staff.RM_PAYSCALE

TRACE_DUPLICATE_KEYS = """
    SELECT rm_code, month_period, count(*) AS row_count, count(*) - 1 AS surplus_rows
    FROM rm_report_rows WHERE rm_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""
_MODAL_ATTRIBUTE_EXPRS = ", ".join(
    f"{sql.most_frequent('rm_report_rows', 'rm_code', name)} AS {name}"
    for name in ATTRIBUTES
)
TRACE_MODAL_ATTRIBUTES = f"""
    SELECT rm_code, {_MODAL_ATTRIBUTE_EXPRS}
    FROM (SELECT DISTINCT rm_code FROM rm_report_rows WHERE rm_code IS NOT NULL) AS o"""
TRACE_CONSOLIDATE_RM_MONTH = f"""
    SELECT rm_code, month_period, {staff.SUMMED_METRICS}
    FROM rm_report_rows AS r WHERE rm_code || month_period IS NOT NULL GROUP BY 1, 2"""
TRACE_ATTACH_RM_ATTRIBUTES = f"""
    SELECT * FROM ({TRACE_CONSOLIDATE_RM_MONTH}) JOIN ({TRACE_MODAL_ATTRIBUTES}) USING (rm_code)"""
TRACE_SORT_RM_HIERARCHY = (
    f"{TRACE_MODAL_ATTRIBUTES} ORDER BY d_region, d_branch, rm_code"
)
TRACE_DISTINCT_MONTHS = f"""
    SELECT CAST(row_number() OVER (ORDER BY month_period) AS INTEGER) AS position, month_period
    FROM ({staff.ORDERED_MONTHS})"""
TRACE_ORDER_MONTHS = (
    f"SELECT month_no AS position, month_period FROM ({staff.ORDERED_MONTHS})"
)
TRACE_ORDER_REPORT_COLUMNS = f"""
    SELECT column_no AS position, column_name AS heading FROM ({staff.RM_EFFICIENCY_WIDE_REPORT})
    UNION VALUES (1, 'd_region'), (2, 'd_branch'), (3, 'rm_code'), (4, 'rm_name'), (5, 'emp_id')"""
TRACE_METRIC_MONTH_LABEL = f"""
    SELECT DISTINCT column_no - 5 AS position, column_name AS heading
    FROM ({staff.RM_EFFICIENCY_WIDE_REPORT})"""
TRACE_UNPIVOT_METRICS = f"""
    SELECT rm_code, month_period, unnest({list(METRICS)}) AS metric,
        unnest([{", ".join(METRICS)}]) AS amount
    FROM ({TRACE_CONSOLIDATE_RM_MONTH})"""
TRACE_METRIC_MONTH_PIVOT = f"""
    PIVOT (
        SELECT rm_code, printf('%04d %s', column_no - 5, column_name) AS heading, cell_value
        FROM ({staff.RM_EFFICIENCY_WIDE_REPORT})
    ) ON heading USING first(cell_value)"""
TRACE_MOM_DECLINE = f"""
    SELECT rm_code, month_period, month_no, retention, retention_declined
    FROM ({staff.RM_EFFICIENCY_REPORT})"""

TRACE_VALIDATE_CONTENT = """
    SELECT count(*) AS row_count, count(d_branch) AS d_branch, count(segment) AS segment,
        count(prem) AS prem, count(pii) AS pii, count(po) AS po, count(ret) AS ret
    FROM segment_measures"""
TRACE_DISTINCT_BRANCHES = (
    "SELECT d_branch, count(*) AS row_count FROM segment_measures GROUP BY 1"
)
_PREMIUM_RANKING = (
    f"(SELECT * FROM ({WEIGHTED_BRANCH_RANKING}) WHERE measure_name = 'Prem')"
)
TRACE_SEGMENT_PIVOT = f"SELECT d_branch, COLUMNS('^actual_') FROM {_PREMIUM_RANKING}"
TRACE_ALIGN_ACTUAL_WEIGHTED = (
    f"SELECT * EXCLUDE (measure_name, branch_rank) FROM {_PREMIUM_RANKING}"
)
TRACE_WEIGHT_SEGMENTS = f"""
    SELECT d_branch, weighted_health, weighted_life, weighted_motor, weighted_sme FROM {_PREMIUM_RANKING}"""
TRACE_WEIGHTED_TOTAL = f"SELECT d_branch, weighted_total FROM {_PREMIUM_RANKING}"
TRACE_RANK_BRANCHES = (
    f"SELECT d_branch, weighted_total, branch_rank FROM {_PREMIUM_RANKING}"
)
TRACE_SORT_BY_TOTAL = f"{WEIGHTED_BRANCH_RANKING} ORDER BY measure_name, branch_rank"
