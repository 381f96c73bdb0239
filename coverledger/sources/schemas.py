"""Input table schemas. Streaming jobs declare them; batch jobs use the schema in the files."""

POLICY_FACTS = """
    load_id bigint, c_no string, inst_no string, policy_no string, d_region string,
    d_branch string, emp_id string, rm_code string, rm_name string, ref_pos_code string,
    biz_type string, segment string, pincode string, start_date_a date, expiry_date date,
    tp_expiry_date date, month_period string, nop int, gross_premium decimal(18,2),
    payin_amount decimal(18,2), payout_amount decimal(18,2), entry_date_db date
"""

POLICY_EXPORTS = """
    row_id bigint, source_file string, source_row int, received_at timestamp_ntz, c_no string,
    inst_no string, policy_no string, start_date string, expiry_date string,
    tp_expiry_date string, gross_premium string, payin_amount string, payout_amount string,
    nop string, d_region string, d_branch string, emp_id string, rm_code string, rm_name string,
    ref_pos_code string, biz_type string, segment string, pincode string, remarks string
"""

INBOX_FILES = (
    "file_id bigint, file_path string, received_at timestamp_ntz, file_bytes binary"
)

EXPENSE_SHEETS = (
    "file_id bigint, source_row int, received_at timestamp_ntz, cells array<string>"
)

SALARY_DATA = """
    cost_centre string, employee_code string, rm_code string, employee_name string,
    month_period string, dt_month_period date, overall_salary decimal(18,2)
"""

RM_REPORT_ROWS = """
    emp_id string, rm_code string, rm_name string, d_branch string, d_region string,
    month_period string, active_pos bigint, nop bigint, gross_premium decimal(18,2),
    payin decimal(18,2), payout decimal(18,2), retention decimal(18,2),
    overall_salary decimal(18,2)
"""

SEGMENT_MEASURES = """
    d_branch string, segment string, prem decimal(18,2), pii decimal(18,2), po decimal(18,2),
    ret decimal(18,2)
"""

BRANCH_TARGETS = """
    d_branch string, lob string, fiscal_year int, target_amount decimal(18,2), remarks string
"""

SCHEMAS = {
    "policy_facts": POLICY_FACTS,
    "policy_exports": POLICY_EXPORTS,
    "inbox_files": INBOX_FILES,
    "expense_sheets": EXPENSE_SHEETS,
    "salary_data": SALARY_DATA,
    "rm_report_rows": RM_REPORT_ROWS,
    "segment_measures": SEGMENT_MEASURES,
    "branch_targets": BRANCH_TARGETS,
}
