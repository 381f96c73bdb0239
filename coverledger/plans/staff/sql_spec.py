"""DuckDB SQL reference queries for the staff reports."""

from coverledger.functions import sql_spec as sql
from coverledger.plans.staff.efficiency_report import METRICS, SHEET_HEADINGS

_PAY_PERIOD = "BETWEEN DATE '2025-04-01' AND DATE '2025-08-31'"
_PAY_AND_SALES_CTES = f"""
    pay AS (SELECT * FROM salary_data WHERE dt_month_period {_PAY_PERIOD}),
    sales AS (SELECT * FROM policy_facts WHERE {sql.IS_SALE} AND start_date_a {_PAY_PERIOD})"""

PAY_AND_SALES_ROLLUP_CTES = f"""
    {_PAY_AND_SALES_CTES}, paid AS (
        SELECT cost_centre, employee_code, rm_code, employee_name, month_period,
            sum(overall_salary) AS total_salary
        FROM pay GROUP BY ALL
    ), sold AS (
        SELECT d_branch, emp_id AS employee_code, rm_code, rm_name, month_period,
            {sql.SALES_METRICS}
        FROM sales GROUP BY ALL
    )"""

RM_PAYSCALE = f"""
    WITH {PAY_AND_SALES_ROLLUP_CTES}
    SELECT coalesce(d_branch, cost_centre) AS branch, employee_code,
        coalesce(paid.rm_code, sold.rm_code) AS rm_code, employee_name, month_period, total_salary,
        rm_name, active_pos, nop, gp, pii AS payin, po AS payout, ret AS retentions
    FROM paid FULL JOIN sold USING (employee_code, month_period)"""

PAYROLL_MATCH_AUDIT = f"""
    WITH {_PAY_AND_SALES_CTES}, paid AS (
        SELECT employee_code, month_period, sum(overall_salary) AS amount,
            count(DISTINCT (cost_centre, rm_code, employee_name)) AS n
        FROM pay GROUP BY 1, 2
    ), sold AS (
        SELECT emp_id AS employee_code, month_period, sum(gross_premium) AS amount,
            count(DISTINCT (d_branch, rm_code, rm_name)) AS n
        FROM sales GROUP BY 1, 2
    )
    SELECT employee_code, month_period,
        CASE WHEN sold.n IS NULL THEN 'salary_only' WHEN paid.n IS NULL THEN 'sales_only'
            WHEN paid.n = 1 AND sold.n = 1 THEN 'matched' ELSE 'repeated' END AS status,
        coalesce(paid.n, 0) AS pay_groups, coalesce(sold.n, 0) AS sales_groups,
        coalesce(paid.amount, 0) AS salary, coalesce(sold.amount, 0) AS gross_premium,
        coalesce(paid.amount * (sold.n - 1), 0) AS excess_salary,
        coalesce(sold.amount * (paid.n - 1), 0) AS excess_premium
    FROM paid FULL JOIN sold USING (employee_code, month_period)
    WHERE employee_code IS NOT NULL AND month_period IS NOT NULL"""

ORDERED_MONTHS = r"""
    SELECT month_period,
        CAST(row_number() OVER (ORDER BY place, month_period) AS INTEGER) AS month_no
    FROM (
        SELECT month_period,
            CASE WHEN regexp_full_match(month_period, '\d+') THEN CAST(month_period AS HUGEINT)
                ELSE coalesce(
                    list_position([lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)],
                        lower(month_period)),
                    row_number() OVER (ORDER BY month_period) - 1) END AS place
        FROM rm_report_rows WHERE rm_code IS NOT NULL AND month_period IS NOT NULL
        GROUP BY month_period
    )"""

SUMMED_METRICS = f"""
    CAST(coalesce(sum(r.active_pos), 0) AS BIGINT) AS active_pos,
    CAST(coalesce(sum(r.nop), 0) AS BIGINT) AS nop,
    {", ".join(f"coalesce(sum(r.{name}), 0) AS {name}" for name in METRICS[2:])}"""

_RM_MONTHS = f"""
    SELECT rm_code, month_period, month_no, o.d_region, o.d_branch, o.rm_name, o.emp_id,
        {SUMMED_METRICS},
        {sql.efficiency("coalesce(sum(r.retention), 0)", "sum(r.overall_salary)")} AS efficiency
    FROM (
        SELECT rm_code,
            {sql.most_frequent("rm_report_rows", "rm_code", "d_region")} AS d_region,
            {sql.most_frequent("rm_report_rows", "rm_code", "d_branch")} AS d_branch,
            {sql.most_frequent("rm_report_rows", "rm_code", "rm_name")} AS rm_name,
            {sql.most_frequent("rm_report_rows", "rm_code", "emp_id")} AS emp_id,
            unnest((SELECT list(m) FROM ({ORDERED_MONTHS}) AS m), recursive := true)
        FROM (SELECT DISTINCT rm_code FROM rm_report_rows
            WHERE rm_code IS NOT NULL AND month_period IS NOT NULL) AS o
    ) AS o
    LEFT JOIN rm_report_rows AS r USING (rm_code, month_period)
    GROUP BY 1, 2, 3, 4, 5, 6, 7"""

_DECLINES = ", ".join(
    f"coalesce({name} < lag({name}) OVER months, false) AS {name}_declined"
    for name in METRICS
)

RM_EFFICIENCY_REPORT = f"""
    SELECT *, {sql.band("efficiency")} AS band, {_DECLINES}
    FROM ({_RM_MONTHS}) WINDOW months AS (PARTITION BY rm_code ORDER BY month_no)"""

RM_EFFICIENCY_WIDE_REPORT = f"""
    WITH cells AS (
        SELECT *, unnest({[*SHEET_HEADINGS, "Efficiency"]}) AS heading, unnest(range(8)) AS block,
            unnest(CAST([{", ".join(METRICS)}, efficiency] AS DOUBLE[])) AS cell_value
        FROM ({_RM_MONTHS})
    )
    SELECT rm_code, heading || ' - ' || month_period AS column_name,
        dense_rank() OVER (ORDER BY d_region, d_branch, rm_code) AS row_no,
        CAST(dense_rank() OVER (ORDER BY block, month_period) + 5 AS INTEGER) AS column_no,
        cell_value
    FROM cells"""

_MONTH_LABELS = ["Apr-25", "May-25", "Jun-25", "Jul-25", "Aug-25"]

_CALENDAR_MONTHS = f"""
    SELECT month_period, CAST(row_number() OVER (ORDER BY list_position({_MONTH_LABELS}, month_period))
        AS INTEGER) AS month_no
    FROM rm_report_rows WHERE rm_code IS NOT NULL GROUP BY month_period"""

RM_EFFICIENCY_FROM_PAYSCALE = f"""
    WITH {PAY_AND_SALES_ROLLUP_CTES}, coded AS (
        SELECT * EXCLUDE (rm_code), s.rm_code AS sales_code, coalesce((
                SELECT min(p.rm_code) FROM paid AS p
                WHERE p.employee_code = s.emp_id AND p.month_period = s.month_period
            ), s.rm_code) AS rm_code
        FROM sales AS s WHERE list_contains({_MONTH_LABELS}, month_period)
    ), stacked AS (
        SELECT employee_code AS emp_id, rm_code, month_period, total_salary AS overall_salary,
            if(names > 0, NULL, employee_name) AS rm_name,
            if(branches > 0, NULL, cost_centre) AS d_branch
        FROM paid LEFT JOIN (
            SELECT rm_code, count(rm_name) AS names, count(d_branch) AS branches
            FROM coded GROUP BY 1
        ) USING (rm_code)
        UNION ALL BY NAME
        SELECT emp_id, rm_code, month_period, rm_name, d_branch, count(nop) AS nop,
            sum(gross_premium) AS gross_premium, sum(payin_amount) AS payin,
            sum(payout_amount) AS payout, payin - payout AS retention
        FROM coded GROUP BY 1, 2, 3, 4, 5, sales_code
        UNION ALL BY NAME
        SELECT rm_code, month_period, count(DISTINCT ref_pos_code) AS active_pos
        FROM coded GROUP BY 1, 2
    ), rm_report_rows AS (
        SELECT *, CASE WHEN d_branch IS NOT NULL THEN
            nullif({sql.most_frequent("sales", "d_branch", "d_region")}, 'Unknown') END AS d_region
        FROM stacked AS o WHERE list_contains({_MONTH_LABELS}, month_period)
    )
    {RM_EFFICIENCY_REPORT.replace(ORDERED_MONTHS, _CALENDAR_MONTHS)}"""

RM_EFFICIENCY_FROM_POLICIES = f"""
    WITH {_PAY_AND_SALES_CTES}, entries AS (
        SELECT emp_id AS employee, false AS is_pay, * FROM sales
        UNION ALL BY NAME SELECT employee_code AS employee, true AS is_pay, * FROM pay
    ), coded AS (
        SELECT * REPLACE (if(employee IS NULL, rm_code, coalesce(
            min(rm_code) FILTER (is_pay) OVER employee_month,
            min(rm_code) OVER employee_month)) AS rm_code)
        FROM entries WHERE list_contains({_MONTH_LABELS}, month_period)
        WINDOW employee_month AS (PARTITION BY employee, month_period)
    ), monthly AS (
        SELECT rm_code, month_period, count(nop) AS nop,
            coalesce(sum(gross_premium), 0) AS gross_premium,
            coalesce(sum(payin_amount), 0) AS payin, coalesce(sum(payout_amount), 0) AS payout,
            payin - payout AS retention, coalesce(sum(overall_salary), 0) AS salary
        FROM (SELECT DISTINCT rm_code, unnest({_MONTH_LABELS}) AS month_period FROM coded)
        LEFT JOIN coded USING (rm_code, month_period)
        WHERE rm_code IS NOT NULL GROUP BY 1, 2
    )
    SELECT *, {sql.efficiency("retention", "salary")} AS efficiency,
        {sql.band("efficiency")} AS band,
        coalesce(retention < lag(retention) OVER (
            PARTITION BY rm_code ORDER BY list_position({_MONTH_LABELS}, month_period)), false)
            AS retention_declined
    FROM monthly"""

_EMPLOYEE_MONTHS = f"""
    SELECT employee_code, month_start, cost_centre, salary, coalesce(earned, 0) AS retention,
        {sql.efficiency("retention", "salary")} AS efficiency, {sql.band("efficiency")} AS band
    FROM (
        SELECT employee_code, {sql.month_start("dt_month_period")} AS month_start,
            min(cost_centre) AS cost_centre, coalesce(sum(overall_salary), 0) AS salary
        FROM salary_data WHERE employee_code IS NOT NULL AND dt_month_period IS NOT NULL
        GROUP BY 1, 2
    )
    LEFT JOIN (
        SELECT emp_id AS employee_code, {sql.month_start("start_date_a")} AS month_start,
            {sql.NET_COMMISSION} AS earned
        FROM policy_facts WHERE {sql.IS_SALE} GROUP BY 1, 2
    ) USING (employee_code, month_start)"""

RM_YTD_EFFICIENCY = f"""
    WITH cumulative AS (
        SELECT employee_code, month_start, salary, retention,
            sum(salary) OVER to_date AS ytd_salary, sum(retention) OVER to_date AS ytd_retention,
            {sql.efficiency("ytd_retention", "ytd_salary")} AS ytd_efficiency
        FROM ({_EMPLOYEE_MONTHS})
        WINDOW to_date AS (
            PARTITION BY employee_code, {sql.fiscal_year("month_start")} ORDER BY month_start)
    )
    SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY ytd_efficiency) - 1)
        / count(*) OVER (PARTITION BY month_start) AS share_below
    FROM cumulative"""

EFFICIENCY_BAND_TRANSITIONS = f"""
    WITH months AS ({_EMPLOYEE_MONTHS}), moves AS (
        SELECT later.month_start, coalesce(earlier.band, 'unpaid') AS from_band,
            later.band AS to_band, count(*) AS employees
        FROM months AS later
        LEFT JOIN months AS earlier ON earlier.employee_code = later.employee_code
            AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
        GROUP BY 1, 2, 3
    )
    SELECT *, employees / sum(employees) OVER (PARTITION BY month_start, from_band)
        AS transition_share
    FROM moves"""

BRANCH_EFFICIENCY_MIX = f"""
    SELECT cost_centre, month_start, count(*) FILTER (band = 'poor') AS poor_count,
        count(*) FILTER (band = 'average') AS average_count,
        count(*) FILTER (band = 'good') AS good_count, median(efficiency) AS median_efficiency,
        coalesce(sum(salary) FILTER (band = 'poor'), 0) AS poor_salary
    FROM ({_EMPLOYEE_MONTHS}) GROUP BY 1, 2"""

SEGMENT_SALARY_EFFICIENCY = f"""
    WITH sales AS (
        SELECT emp_id AS employee_code, {sql.month_start("start_date_a")} AS month_start,
            if({sql.SEGMENT_WEIGHT} > 0, upper(segment), 'OTHER') AS line,
            payin_amount, payout_amount, count(*) OVER (PARTITION BY emp_id, month_start) AS sharing
        FROM policy_facts WHERE {sql.IS_SALE} AND emp_id IS NOT NULL AND start_date_a IS NOT NULL
    ), pay AS (
        SELECT employee_code, {sql.month_start("dt_month_period")} AS month_start,
            sum(overall_salary) AS salary
        FROM salary_data WHERE dt_month_period IS NOT NULL GROUP BY 1, 2
    )
    SELECT month_start, coalesce(line, 'UNALLOCATED') AS segment, {sql.NET_COMMISSION} AS retention,
        coalesce(fsum(CAST(salary AS DOUBLE) / coalesce(sharing, 1)), 0) AS allocated_salary,
        coalesce({sql.safe_divide("retention", "allocated_salary")}, 0) AS efficiency
    FROM sales FULL JOIN pay USING (employee_code, month_start) GROUP BY 1, 2"""

TOP_RMS_PER_BRANCH = f"""
    WITH results AS (
        SELECT {sql.fiscal_year("start_date_a")} AS fiscal_year, d_branch, rm_code,
            {sql.NET_COMMISSION} AS retention, count(nop) AS nop
        FROM policy_facts
        WHERE {sql.IS_SALE} AND {sql.is_person_code("rm_code")}
            AND d_branch IS NOT NULL AND start_date_a IS NOT NULL
        GROUP BY 1, 2, 3
    )
    SELECT fiscal_year, d_branch,
        CAST(row_number() OVER (PARTITION BY fiscal_year, d_branch ORDER BY retention DESC, rm_code)
            AS INTEGER) AS rm_rank,
        rm_code, retention, nop, count(*) OVER (PARTITION BY fiscal_year, d_branch) AS branch_rms
    FROM results QUALIFY rm_rank <= 3"""

RM_DECLINE_STREAKS = f"""
    WITH sales AS (
        SELECT *, {sql.month_start("start_date_a")} AS month_start FROM policy_facts
        WHERE {sql.IS_SALE} AND rm_code IS NOT NULL AND start_date_a IS NOT NULL
    ), monthly AS (
        SELECT rm_code, month_start, {sql.NET_COMMISSION} AS retention,
            lag(retention) OVER (PARTITION BY rm_code ORDER BY month_start) AS earlier
        FROM (
            SELECT rm_code, unnest((SELECT list(DISTINCT month_start) FROM sales)) AS month_start
            FROM (SELECT DISTINCT rm_code FROM sales)
        )
        LEFT JOIN sales USING (rm_code, month_start) GROUP BY 1, 2
    ), runs AS (
        SELECT *, count(*) FILTER (retention >= earlier)
            OVER (PARTITION BY rm_code ORDER BY month_start) AS run
        FROM monthly QUALIFY retention < earlier
    )
    SELECT rm_code, min(month_start) AS first_month, max(month_start) AS last_month,
        CAST(count(*) AS INTEGER) AS streak_length, max(earlier) AS retention_before,
        min(retention) AS retention_after
    FROM runs GROUP BY rm_code, run HAVING count(*) >= 3"""

RM_MASTER_ATTRIBUTES = f"""
    SELECT rm_code, {sql.most_frequent("policy_facts", "rm_code", "emp_id")} AS emp_id,
        {sql.most_frequent("policy_facts", "rm_code", "rm_name")} AS rm_name,
        {sql.most_frequent("policy_facts", "rm_code", "d_region")} AS d_region,
        {sql.most_frequent("policy_facts", "rm_code", "d_branch")} AS d_branch,
        * EXCLUDE (rm_code)
    FROM (
        SELECT rm_code, count(*) AS row_count, count(DISTINCT emp_id) AS emp_id_variants,
            count(DISTINCT rm_name) AS name_variants, count(DISTINCT d_branch) AS branch_variants
        FROM policy_facts WHERE rm_code IS NOT NULL GROUP BY 1
    ) AS o"""

RM_IDENTITY_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT * FROM (
            SELECT emp_id, rm_code FROM policy_facts
            UNION SELECT employee_code, rm_code FROM salary_data
        )
        WHERE emp_id <> '' AND {sql.is_person_code("rm_code")}
    ), reach (origin, emp_id) AS (
        SELECT emp_id, emp_id FROM links
        UNION
        SELECT origin, other.emp_id
        FROM reach JOIN links USING (emp_id) JOIN links AS other USING (rm_code)
    ), employees AS (
        SELECT emp_id, min(origin) AS group_id FROM reach GROUP BY 1
    )
    SELECT *, count(*) FILTER (id_kind = 'employee') OVER (PARTITION BY group_id) AS employee_ids,
        count(*) FILTER (id_kind = 'rm_code') OVER (PARTITION BY group_id) AS rm_codes
    FROM (
        SELECT 'employee' AS id_kind, emp_id AS id_value, group_id FROM employees
        UNION SELECT 'rm_code', rm_code, group_id FROM employees JOIN links USING (emp_id)
    )"""
