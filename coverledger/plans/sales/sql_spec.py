"""Reference implementations of the sales reports in DuckDB SQL."""

from coverledger.functions import sql_spec as sql

RM_MONTHLY_METRICS = f"""
    SELECT d_branch, rm_code, rm_name, month_period, {sql.SALES_METRICS}
    FROM policy_facts
    WHERE {sql.IS_SALE} AND start_date_a BETWEEN DATE '2025-04-01' AND DATE '2025-10-31'
    GROUP BY ALL"""

_PIVOT_CELLS = ", ".join(
    f"any_value({metric}) FILTER (month_period = '{month}-25')"
    f" AS {metric.replace('_', '')}_{month.lower()}_25"
    for metric in ("active_pos", "nop", "gp", "pii", "po", "ret")
    for month in ("Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct")
)

RM_MONTHLY_PIVOT = f"""
    SELECT d_branch, rm_code, rm_name, {_PIVOT_CELLS} FROM ({RM_MONTHLY_METRICS}) GROUP BY ALL"""

RM_METRICS_INCREMENTAL_REFRESH = f"""
    SELECT d_branch, rm_code, rm_name, month_period, {sql.SALES_METRICS},
        CASE WHEN min(entry_date_db) > DATE '2025-10-31' THEN 'inserted'
            WHEN max(entry_date_db) > DATE '2025-10-31' THEN 'updated'
            ELSE 'kept' END AS refresh_action
    FROM policy_facts WHERE {sql.IS_SALE} GROUP BY ALL"""

SALES_HIERARCHY_ROLLUP = f"""
    SELECT month_period,
        CASE grouping(d_region, d_branch, rm_code)
            WHEN 0 THEN 'rm' WHEN 1 THEN 'branch' WHEN 3 THEN 'region' ELSE 'company'
        END AS rollup_level,
        d_region, d_branch, rm_code, {sql.SALES_METRICS}
    FROM policy_facts WHERE {sql.IS_SALE}
    GROUP BY month_period, ROLLUP (d_region, d_branch, rm_code)"""

_PINCODE_METRICS = """
    pincode, pincode IS NOT NULL AS is_valid, count(*) AS row_count, count(nop) AS nop,
    sum(gross_premium) AS gross_premium"""
_WITH_VALID_PINCODES = (
    f"SELECT * REPLACE ({sql.VALID_PINCODE} AS pincode) FROM policy_facts"
)

PINCODE_PREMIUM_ROLLUP = f"""
    SELECT upper(segment) AS segment, {_PINCODE_METRICS}
    FROM ({_WITH_VALID_PINCODES}) GROUP BY 1, 2"""

PINCODE_LIFE_VARIANTS = f"""
    WITH life AS (
        SELECT *, {sql.parse_integer("inst_no")} AS instalment
        FROM ({_WITH_VALID_PINCODES}) WHERE upper({sql.strip_whitespace("segment")}) = 'LIFE'
    )
    SELECT variant, {_PINCODE_METRICS}
    FROM (
        SELECT 'all_business' AS variant, * FROM life
        UNION ALL SELECT 'new_policies', * FROM life WHERE biz_type = 'N' AND instalment <= 1
        UNION ALL SELECT 'later_instalments', * FROM life WHERE biz_type = 'N' AND instalment > 1
        UNION ALL SELECT 'renewals', * FROM life WHERE biz_type = 'R'
    )
    GROUP BY 1, 2"""

RETENTION_RECONCILIATION = f"""
    SELECT d_branch, month_period, coalesce(sum(payin_amount - payout_amount), 0) AS row_retention,
        sum(payin_amount) - sum(payout_amount) AS group_retention,
        coalesce(sum(payin_amount) FILTER (payout_amount IS NULL), 0) AS payin_only,
        coalesce(sum(payout_amount) FILTER (payin_amount IS NULL), 0) AS payout_only,
        if(group_retention IS NULL, NULL, payin_only - payout_only) AS gap,
        count(*) FILTER ((payin_amount IS NULL) <> (payout_amount IS NULL)) AS one_sided_rows
    FROM policy_facts WHERE {sql.IS_SALE} GROUP BY d_branch, month_period"""

LATE_BOOKING_RESTATEMENT = f"""
    WITH delays AS (
        SELECT {sql.month_start("start_date_a")} AS month_start,
            CAST(greatest(date_diff('month', start_date_a, entry_date_db), 0) AS INTEGER)
                AS months_late,
            count(*) AS row_count,
            count(*) FILTER (month_period IS DISTINCT FROM strftime(start_date_a, '%b-%y'))
                AS mislabelled_rows,
            coalesce(sum(gross_premium), 0) AS gross_premium
        FROM policy_facts WHERE {sql.IS_SALE} AND start_date_a IS NOT NULL GROUP BY 1, 2
    )
    SELECT *,
        sum(gross_premium) OVER (PARTITION BY month_start ORDER BY months_late) AS premium_so_far,
        {sql.safe_divide("premium_so_far", "sum(gross_premium) OVER (PARTITION BY month_start)")}
            AS share_so_far
    FROM delays"""

DASHBOARD_STAR_EXPORT = f"""
    WITH sales AS (
        SELECT * FROM policy_facts WHERE {sql.IS_SALE} AND start_date_a IS NOT NULL
    ), facts AS (
        SELECT {sql.month_start("start_date_a")} AS month_start, d_branch, rm_code,
            upper(segment) AS segment, biz_type, count(nop) AS nop,
            coalesce(sum(gross_premium), 0) AS gross_premium,
            coalesce(sum(payin_amount), 0) AS payin, coalesce(sum(payout_amount), 0) AS payout
        FROM sales GROUP BY 1, 2, 3, 4, 5
    )
    SELECT month_start, d_branch, rm_code, segment, biz_type,
        {sql.most_frequent("sales", "d_branch", "d_region")} AS d_region,
        {sql.most_frequent("sales", "rm_code", "rm_name")} AS rm_name,
        {sql.fiscal_year("month_start")} AS fiscal_year, nop, gross_premium, payin, payout
    FROM facts AS o"""

POLICY_RENEWAL_RATES = f"""
    WITH sales AS (
        SELECT * FROM policy_facts
        WHERE {sql.IS_SALE} AND policy_no <> '' AND expiry_date IS NOT NULL
    ), terms AS (
        SELECT policy_no, expiry_date, first(d_branch ORDER BY load_id) AS d_branch,
            sum(gross_premium) AS premium
        FROM sales WHERE expiry_date <= DATE '2025-10-31' GROUP BY 1, 2
    ), outcomes AS (
        SELECT *, EXISTS (
            SELECT 1 FROM sales AS r
            WHERE r.biz_type = 'R' AND r.policy_no = t.policy_no AND r.expiry_date > t.expiry_date
                AND abs(r.start_date_a - t.expiry_date) <= 30) AS renewed
        FROM terms AS t
    )
    SELECT d_branch, {sql.month_start("expiry_date")} AS expiry_month, count(*) AS terms_due,
        count(*) FILTER (renewed) AS terms_renewed, terms_renewed / terms_due AS renewal_rate,
        coalesce(sum(premium) FILTER (NOT renewed), 0) AS lapsed_premium
    FROM outcomes GROUP BY 1, 2"""

POLICIES_IN_FORCE = f"""
    WITH month_ends AS (
        SELECT last_day(unnest(generate_series(
            DATE '2024-04-01', DATE '2025-12-01', INTERVAL 1 MONTH))) AS month_end
    )
    SELECT month_end, d_branch, count(*) AS in_force,
        coalesce(sum(gross_premium), 0) AS premium_in_force,
        count(*) FILTER (expiry_date - month_end BETWEEN 0 AND 30
            OR tp_expiry_date - month_end BETWEEN 0 AND 30) AS expiring_soon
    FROM policy_facts JOIN month_ends ON month_end BETWEEN start_date_a AND expiry_date
    WHERE {sql.IS_SALE} AND nop IS NOT NULL GROUP BY 1, 2"""
