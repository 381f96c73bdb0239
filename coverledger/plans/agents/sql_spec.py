"""DuckDB SQL reference implementations of the agent reports."""

from coverledger.functions import sql_spec as sql

AGENT_SALES = f"""
    SELECT *, {sql.month_start("start_date_a")} AS month_start
    FROM policy_facts WHERE {sql.IS_SALE} AND {sql.is_person_code("ref_pos_code")}"""

POS_ACTIVITY_FLOW = f"""
    WITH active AS (
        SELECT DISTINCT d_branch, ref_pos_code, month_start,
            month_start = min(month_start) OVER (PARTITION BY d_branch, ref_pos_code) AS is_new
        FROM ({AGENT_SALES}) WHERE d_branch IS NOT NULL AND month_start IS NOT NULL
    ), carried AS (
        SELECT d_branch, ref_pos_code, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start,
            true AS was_active
        FROM active
    )
    SELECT d_branch, month_start, count(is_new) AS active_pos, count(*) FILTER (is_new) AS new_pos,
        count(is_new) FILTER (was_active) AS retained_pos,
        active_pos - new_pos - retained_pos AS returned_pos,
        count(*) FILTER (is_new IS NULL) AS lapsed_pos
    FROM active FULL JOIN carried USING (d_branch, ref_pos_code, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM active) GROUP BY 1, 2"""

POS_COHORT_ACTIVITY = f"""
    WITH sales AS (
        SELECT *, min(month_start) OVER (PARTITION BY ref_pos_code) AS cohort_month
        FROM ({AGENT_SALES}) WHERE month_start IS NOT NULL
    ), sizes AS (
        SELECT cohort_month, count(DISTINCT ref_pos_code) AS cohort_size FROM sales GROUP BY 1
    )
    SELECT cohort_month,
        CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since, cohort_size,
        count(DISTINCT ref_pos_code) AS active_pos, active_pos / cohort_size AS active_share,
        coalesce(sum(gross_premium), 0) AS gross_premium
    FROM sales JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3"""

ROLLING_ACTIVE_POS = f"""
    WITH sales AS (
        SELECT * FROM policy_facts
        WHERE {sql.IS_SALE} AND rm_code IS NOT NULL AND start_date_a IS NOT NULL
    )
    SELECT rm_code, sale_date,
        count(DISTINCT ref_pos_code) FILTER (start_date_a > sale_date - 30) AS active_pos_30,
        count(DISTINCT ref_pos_code) AS active_pos_90, count(nop) AS nop_90
    FROM (SELECT DISTINCT rm_code, start_date_a AS sale_date FROM sales) JOIN sales USING (rm_code)
    WHERE start_date_a BETWEEN sale_date - 89 AND sale_date GROUP BY 1, 2"""

LOSS_MAKING_POS = f"""
    SELECT ref_pos_code, count(*) AS row_count, count(*) FILTER (loss > 0) AS loss_rows,
        sum(loss) FILTER (loss > 0) AS loss_amount, -sum(loss) AS net_retention,
        first(load_id ORDER BY loss DESC, load_id) AS worst_load_id
    FROM (SELECT *, payout_amount - payin_amount AS loss FROM ({AGENT_SALES}))
    WHERE gross_premium > 0 AND loss IS NOT NULL GROUP BY 1 HAVING max(loss) > 0"""

POS_PREMIUM_CONCENTRATION = f"""
    WITH agents AS (
        SELECT d_branch, ref_pos_code, sum(gross_premium) AS premium
        FROM ({AGENT_SALES}) WHERE d_branch IS NOT NULL GROUP BY 1, 2 HAVING premium > 0
    ), ranked AS (
        SELECT *, row_number() OVER largest_first AS place,
            5 * sum(premium) OVER largest_first >= 4 * sum(premium) OVER (PARTITION BY d_branch)
                AS is_enough
        FROM agents
        WINDOW largest_first AS (PARTITION BY d_branch ORDER BY premium DESC, ref_pos_code)
    )
    SELECT d_branch, count(*) AS agents, sum(premium) AS agent_premium,
        arg_min(ref_pos_code, place) AS top_pos_code,
        {sql.safe_divide("max(premium)", "sum(premium)")} AS top_share,
        min(place) FILTER (is_enough) AS agents_for_80
    FROM ranked GROUP BY 1"""

BRANCH_POS_NETWORKS = f"""
    WITH RECURSIVE works_for AS (
        SELECT d_branch, ref_pos_code FROM ({AGENT_SALES})
        WHERE d_branch <> '' GROUP BY 1, 2 HAVING count(*) >= 2
    ), links AS (
        SELECT DISTINCT one.d_branch, other.d_branch AS partner
        FROM works_for AS one JOIN works_for AS other USING (ref_pos_code)
    ), reach (origin, d_branch) AS (
        SELECT d_branch, d_branch FROM links GROUP BY d_branch HAVING min(partner) = d_branch
        UNION SELECT origin, partner FROM reach JOIN links USING (d_branch)
    ), members AS (
        SELECT d_branch, min(origin) AS network_id FROM reach GROUP BY 1
    ), networks AS (
        SELECT network_id, count(DISTINCT d_branch) AS network_branches,
            count(DISTINCT ref_pos_code) AS network_pos
        FROM members JOIN works_for USING (d_branch) GROUP BY 1
    )
    SELECT d_branch, network_id, network_branches, network_pos, count(*) - 1 AS linked_branches
    FROM members JOIN networks USING (network_id) JOIN links USING (d_branch) GROUP BY ALL"""
