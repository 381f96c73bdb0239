"""DuckDB SQL reference implementations of the branch reports."""

from coverledger.functions import sql_spec as sql
from coverledger.plans.expenses.sql_spec import NAMED_EXPENSE_CELLS

_ACTUALS = ", ".join(
    f"coalesce(sum(amount) FILTER (upper(segment) = '{name.upper()}'), 0) AS actual_{name}"
    for name in ("health", "life", "motor", "sme")
)

WEIGHTED_BRANCH_RANKING = f"""
    WITH actuals AS (
        SELECT measure_name, d_branch, {_ACTUALS}
        FROM (
            SELECT d_branch, segment, unnest(['Prem', 'PII', 'PO', 'Ret']) AS measure_name,
                unnest([prem, pii, po, ret]) AS amount
            FROM segment_measures WHERE d_branch IS NOT NULL AND segment IS NOT NULL
        )
        GROUP BY 1, 2
    )
    SELECT *, actual_health * 4 AS weighted_health, actual_life * 2 AS weighted_life,
        actual_motor AS weighted_motor, actual_sme * 2 AS weighted_sme,
        weighted_health + weighted_life + weighted_motor + weighted_sme AS weighted_total,
        row_number() OVER (PARTITION BY measure_name ORDER BY weighted_total DESC, d_branch)
            AS branch_rank
    FROM actuals"""

SEGMENT_INPUT_CHECKS = f"""
    SELECT CASE WHEN count(*) = 0 THEN 'empty' WHEN count(d_branch) = 0 THEN 'no_branch'
            WHEN count(segment) = 0 THEN 'no_segment' ELSE 'ok' END AS verdict,
        count(*) AS row_count, count(DISTINCT [d_branch]) AS branches,
        count(*) - count(d_branch) AS null_branch_rows,
        count(*) - count(segment) AS null_segment_rows,
        count(d_branch || segment) FILTER ({sql.SEGMENT_WEIGHT} = 0) AS unweighted_rows,
        coalesce(sum(prem) FILTER (d_branch IS NULL OR {sql.SEGMENT_WEIGHT} = 0), 0) AS dropped_prem
    FROM segment_measures"""

RANKING_WEIGHT_SCENARIOS = """
    WITH totals AS (
        SELECT scenario, d_branch, coalesce(sum(prem * weights[slot]), 0) AS weighted_total,
            row_number() OVER (PARTITION BY scenario ORDER BY weighted_total DESC, d_branch)
                AS branch_rank
        FROM (
            SELECT d_branch, CAST(prem AS DECIMAL(38, 2)) AS prem,
                list_position(['HEALTH', 'LIFE', 'MOTOR', 'SME'], upper(segment)) AS slot,
                unnest(['standard', 'equal', 'double_health', 'double_life', 'double_motor',
                    'double_sme']) AS scenario,
                unnest([[4, 2, 1, 2], [1, 1, 1, 1], [8, 2, 1, 2], [4, 4, 1, 2], [4, 2, 2, 2],
                    [4, 2, 1, 4]]) AS weights
            FROM segment_measures WHERE d_branch IS NOT NULL AND segment IS NOT NULL
        )
        GROUP BY 1, 2
    )
    SELECT totals.*, standard.branch_rank - totals.branch_rank AS places_gained
    FROM totals JOIN totals AS standard USING (d_branch) WHERE standard.scenario = 'standard'"""

BRANCH_RANK_MOVEMENT = f"""
    WITH ranked AS (
        SELECT *, row_number()
            OVER (PARTITION BY month_start ORDER BY weighted_total DESC, d_branch) AS branch_rank
        FROM (
            SELECT {sql.month_start("start_date_a")} AS month_start, d_branch,
                coalesce(sum(gross_premium * {sql.SEGMENT_WEIGHT}), 0) AS weighted_total
            FROM policy_facts
            WHERE {sql.IS_SALE} AND d_branch || segment IS NOT NULL AND start_date_a IS NOT NULL
            GROUP BY 1, 2
        )
    )
    SELECT later.*, earlier.branch_rank AS previous_rank,
        earlier.branch_rank - later.branch_rank AS places_gained
    FROM ranked AS later
    LEFT JOIN ranked AS earlier ON earlier.d_branch = later.d_branch
        AND earlier.month_start + INTERVAL 1 MONTH = later.month_start"""

BRANCH_MONTHLY_PROFIT = f"""
    WITH entries AS (
        SELECT {sql.strip_whitespace("d_branch")} AS branch,
            {sql.month_start("start_date_a")} AS month_start, payin_amount, payout_amount
        FROM policy_facts WHERE {sql.IS_SALE}
        UNION ALL BY NAME
        SELECT {sql.strip_whitespace("cost_centre")} AS branch,
            {sql.month_start("dt_month_period")} AS month_start, overall_salary
        FROM salary_data
        UNION ALL BY NAME
        SELECT {sql.strip_whitespace("actual_branch")} AS branch,
            {sql.month_start(sql.month("month_period"))} AS month_start,
            {sql.parse_amount("total_exp")} AS spent
        FROM ({NAMED_EXPENSE_CELLS})
        QUALIFY row_number() OVER (PARTITION BY branch, month_start, {sql.strip_whitespace("branch_name")}
            ORDER BY received_at DESC, file_id DESC, source_row DESC) = 1
    )
    SELECT branch AS d_branch, month_start, {sql.NET_COMMISSION} AS retention,
        coalesce(sum(overall_salary), 0) AS salary, coalesce(sum(spent), 0) AS expenses,
        retention - salary - expenses AS profit,
        {sql.safe_divide("retention", "salary + expenses")} AS cost_cover
    FROM entries WHERE NOT {sql.is_missing("branch")} AND month_start IS NOT NULL GROUP BY 1, 2"""

BRANCH_TARGET_ATTAINMENT = f"""
    WITH planned AS (
        SELECT d_branch, upper(lob) AS lob, sum(target_amount) AS target_amount
        FROM branch_targets WHERE fiscal_year = 2025 GROUP BY 1, 2
    ), sold AS (
        SELECT d_branch, upper(segment) AS lob,
            sum(gross_premium) FILTER (year(start_date_a) = 2024) AS earlier,
            sum(gross_premium) FILTER (year(start_date_a) = 2025 AND biz_type = 'N') AS fresh,
            sum(gross_premium) FILTER (year(start_date_a) = 2025 AND biz_type = 'R') AS renewed
        FROM policy_facts
        WHERE {sql.IS_SALE} AND year(start_date_a) IN (2024, 2025)
            AND month(start_date_a) BETWEEN 4 AND 10
        GROUP BY 1, 2
    )
    SELECT d_branch, lob, target_amount, coalesce(earlier, 0) AS py_achieved,
        coalesce(fresh, 0) AS ytd_fresh, coalesce(renewed, 0) AS ytd_renewals,
        ytd_fresh + ytd_renewals AS ytd_total, ytd_total - target_amount AS ytd_variance,
        100 * {sql.safe_divide("ytd_total", "target_amount")} AS achieved_pct
    FROM planned FULL JOIN sold USING (d_branch, lob)
    WHERE d_branch IS NOT NULL AND lob IS NOT NULL"""

BRANCH_NAME_AUDIT = f"""
    WITH names AS (
        SELECT d_branch, count(*) FILTER (source = 1) AS policy_rows,
            count(*) FILTER (source = 2) AS salary_rows, count(*) FILTER (source = 3) AS target_rows
        FROM (
            SELECT d_branch, 1 AS source FROM policy_facts
            UNION ALL SELECT cost_centre, 2 FROM salary_data
            UNION ALL SELECT d_branch, 3 FROM branch_targets
        )
        GROUP BY 1
    )
    SELECT *, count(*) OVER spellings AS variants,
        first_value(d_branch) OVER (
            spellings ORDER BY policy_rows + salary_rows + target_rows DESC, d_branch
        ) AS preferred_name
    FROM names WINDOW spellings AS (PARTITION BY upper({sql.strip_whitespace("d_branch")}))"""
