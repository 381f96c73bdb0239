"""DuckDB reference SQL for each model's output rows and actuals, excluding predictions."""

from coverledger.functions import sql_spec as sql
from coverledger.functions.segments import SEGMENTS

_SALES = f"(SELECT * FROM policy_facts WHERE {sql.IS_SALE})"

BRANCH_PREMIUM_ACTUALS = f"""
    SELECT d_branch, month_start,
        coalesce(sum(gross_premium) FILTER (sold_in = month_start), 0) AS actual_premium,
        coalesce(sum(gross_premium) FILTER (sold_in = DATE '2025-09-01'), 0) AS naive_premium
    FROM (
        SELECT *, {sql.month_start("start_date_a")} AS sold_in,
            make_date(2025, unnest([10, 11, 12]), 1) AS month_start
        FROM {_SALES}
    )
    WHERE d_branch IS NOT NULL GROUP BY 1, 2 HAVING min(sold_in) < DATE '2025-10-01'"""

GOOD_BAND_MISSES = f"""
    WITH paid AS (
        SELECT employee_code, sum(overall_salary) AS pay FROM salary_data
        WHERE strftime(dt_month_period, '%Y-%m') = '2025-10' GROUP BY 1 HAVING pay > 0
    ), sellers AS (
        SELECT emp_id AS employee_code, sum(coalesce(payin_amount, 0) - coalesce(payout_amount, 0))
            FILTER (strftime(start_date_a, '%Y-%m') = '2025-10') AS earned
        FROM {_SALES} GROUP BY 1 HAVING min(start_date_a) < DATE '2025-10-01'
    )
    SELECT employee_code, coalesce(earned, 0) < 1.995 * pay AS missed_good
    FROM paid JOIN sellers USING (employee_code)"""

RENEWAL_OUTCOMES = f"""
    SELECT DISTINCT policy_no, expiry_date, EXISTS (
        SELECT 1 FROM {_SALES} AS r
        WHERE r.biz_type = 'R' AND r.policy_no = t.policy_no AND r.expiry_date > t.expiry_date
            AND abs(r.start_date_a - t.expiry_date) <= 30) AS renewed
    FROM {_SALES} AS t
    WHERE policy_no <> '' AND start_date_a < DATE '2025-08-01'
        AND expiry_date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'"""

PAYOUTS_TO_ESTIMATE = f"""
    SELECT load_id, payout_amount FROM {_SALES}
    WHERE payin_amount IS NOT NULL
        AND (payout_amount IS NOT NULL AND start_date_a < DATE '2025-10-01') IS NOT TRUE"""

FLAT_RATE_PAYOUT_ERROR = f"""
    WITH known AS (
        SELECT *, start_date_a < DATE '2025-10-01' AS is_training FROM {_SALES}
        WHERE payin_amount + payout_amount IS NOT NULL
    )
    SELECT sum(abs(payout_amount - payin_amount * (
        SELECT sum(payout_amount) / sum(payin_amount) FROM known WHERE is_training)))
    FROM known WHERE is_training IS NOT TRUE"""

SEGMENTS_TO_SUGGEST = f"""
    SELECT load_id, nullif(upper({sql.strip_whitespace("segment")}), '') AS known_segment FROM policy_facts
    WHERE known_segment IS NULL
        OR known_segment IN {SEGMENTS} AND (start_date_a < DATE '2025-10-01') IS NOT TRUE"""

_SHARES = ", ".join(
    f"avg(if(upper(segment) = '{name}', 1, 0)) AS {name.lower()}_share"
    for name in SEGMENTS
)

BRANCH_SEGMENT_MIX = f"""
    SELECT d_branch, {_SHARES} FROM {_SALES}
    WHERE d_branch IS NOT NULL AND upper(segment) IN {SEGMENTS} GROUP BY 1"""

POLICIES_IN_PAID_MONTHS = f"""
    SELECT employee_code, month_start, count(nop) AS nop
    FROM (
        SELECT DISTINCT employee_code, {sql.month_start("dt_month_period")} AS month_start
        FROM salary_data WHERE employee_code IS NOT NULL AND dt_month_period IS NOT NULL
    )
    LEFT JOIN {_SALES} ON emp_id = employee_code AND {sql.month_start("start_date_a")} = month_start
    GROUP BY 1, 2"""
