"""DuckDB reference queries for each stream's expected output after all input is processed."""

from coverledger.functions import sql_spec as sql
from coverledger.plans.agents.sql_spec import AGENT_SALES
from coverledger.plans.policies.sql_spec import PARSED_EXPORTS
from coverledger.plans.sales.sql_spec import RM_MONTHLY_METRICS

STREAM_RM_MONTHLY_METRICS = RM_MONTHLY_METRICS

STREAM_POLICY_INGEST = f"""
    SELECT source_file, count(*) FILTER (NOT is_bad) AS loaded_rows,
        count(*) FILTER (is_bad) AS quarantined_rows,
        count(*) FILTER (NOT is_bad AND start_date IS NULL) AS undated_rows,
        count(*) FILTER (NOT is_bad AND rm_code = '0') AS direct_rows,
        coalesce(sum(gross_premium) FILTER (NOT is_bad), 0) AS total_premium,
        coalesce(sum(payin_amount - payout_amount) FILTER (NOT is_bad), 0) AS total_retention
    FROM ({PARSED_EXPORTS}) GROUP BY 1"""

STREAM_CORRECTED_BRANCH_TOTALS = f"""
    SELECT d_branch, {sql.month_start("start_date")} AS month_start, count(*) AS current_rows,
        coalesce(sum(gross_premium), 0) AS gross_premium, coalesce(sum(payin_amount), 0) AS payin,
        coalesce(sum(payout_amount), 0) AS payout
    FROM (
        SELECT * FROM ({PARSED_EXPORTS}) WHERE c_no <> '' AND NOT is_bad
        QUALIFY row_number() OVER (PARTITION BY pk ORDER BY received_at DESC, row_id DESC) = 1
    )
    WHERE {sql.IS_SALE} GROUP BY 1, 2"""

STREAM_RM_EFFICIENCY = f"""
    WITH paid AS (
        SELECT employee_code, month_period, coalesce(sum(overall_salary), 0) AS pay
        FROM salary_data GROUP BY 1, 2
    ), sold AS (
        SELECT emp_id AS employee_code, month_period, {sql.NET_COMMISSION} AS earned
        FROM policy_facts WHERE {sql.IS_SALE} GROUP BY 1, 2
    )
    SELECT employee_code, month_period,
        CASE WHEN pay IS NULL THEN 'sales_only' WHEN earned IS NULL THEN 'salary_only'
            ELSE 'both' END AS sides,
        coalesce(pay, 0) AS salary, coalesce(earned, 0) AS retention,
        {sql.efficiency("retention", "salary")} AS efficiency, {sql.band("efficiency")} AS band
    FROM paid FULL JOIN sold USING (employee_code, month_period)
    WHERE employee_code IS NOT NULL AND month_period IS NOT NULL"""

STREAM_BRANCH_LEADERBOARD = f"""
    SELECT d_branch, count(*) AS sale_count,
        coalesce(sum(gross_premium * {sql.SEGMENT_WEIGHT}), 0) AS weighted_total,
        row_number() OVER (ORDER BY weighted_total DESC, d_branch) AS branch_rank
    FROM (SELECT DISTINCT * EXCLUDE (load_id, entry_date_db) FROM policy_facts)
    WHERE {sql.IS_SALE} AND d_branch IS NOT NULL AND segment IS NOT NULL GROUP BY 1"""

STREAM_POS_SELLING_SPELLS = f"""
    WITH gaps AS (
        SELECT *, start_date_a - lag(start_date_a)
            OVER (PARTITION BY ref_pos_code ORDER BY start_date_a) AS gap
        FROM ({AGENT_SALES}) WHERE start_date_a IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 60)
            OVER (PARTITION BY ref_pos_code ORDER BY start_date_a) AS spell
        FROM gaps
    )
    SELECT ref_pos_code, min(start_date_a) AS first_day, max(start_date_a) AS last_day,
        count(*) AS row_count, coalesce(sum(gross_premium), 0) AS gross_premium,
        (SELECT max(start_date_a) FROM gaps) - max(start_date_a) <= 60 AS is_open
    FROM numbered GROUP BY ref_pos_code, spell"""
