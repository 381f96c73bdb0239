"""DuckDB SQL reference implementations of the expense jobs."""

from coverledger.functions import sql_spec as sql
from coverledger.plans.expenses.layout import (
    AMOUNT_COLUMNS,
    CATEGORIES,
    EXPENSE_HEADERS,
    TEXT_COLUMNS,
)

_CELLS = ", ".join(
    f"d.cells[list_position(h.cells, '{header}')] AS {name}"
    for header, name in EXPENSE_HEADERS.items()
)
_TEXTS = ", ".join(
    sql.strip_whitespace(f"coalesce(nullif({name}, 'nan'), '')") + f" AS {name}"
    for name in TEXT_COLUMNS
)
_AMOUNTS = ", ".join(
    f"coalesce({sql.parse_amount(name)}, 0) AS {name}" for name in AMOUNT_COLUMNS
)
_CATEGORIES = ", ".join(CATEGORIES)

NAMED_EXPENSE_CELLS = f"""
    SELECT d.file_id, d.source_row, d.received_at, {_CELLS}
    FROM expense_sheets AS d
    LEFT JOIN expense_sheets AS h ON h.file_id = d.file_id AND h.source_row = 1
    WHERE d.source_row > 1"""

_CURRENT_CELLS = f"""
    SELECT *, count(*) OVER (PARTITION BY branch_name, month_start) AS versions
    FROM (
        SELECT * REPLACE ({sql.strip_whitespace("branch_name")} AS branch_name),
            {sql.month_start(sql.month("month_period"))} AS month_start
        FROM ({NAMED_EXPENSE_CELLS})
    )
    WHERE NOT {sql.is_missing("branch_name")} AND month_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_name, month_start
        ORDER BY received_at DESC, file_id DESC, source_row DESC) = 1"""

_CURRENT_AMOUNTS = f"""
    SELECT *, coalesce({sql.parse_amount("cell")}, 0) AS amount
    FROM ({_CURRENT_CELLS}) UNPIVOT INCLUDE NULLS (cell FOR category IN ({_CATEGORIES}))"""

BRANCH_COST_CONVERT = f"""
    SELECT file_id, source_row, {_TEXTS}, {sql.parse_integer("no_of_emp")} AS no_of_emp,
        {sql.month("month_period")} AS month_period, {_AMOUNTS}
    FROM ({NAMED_EXPENSE_CELLS})"""

BRANCH_COST_UPSERT = f"""
    SELECT branch_name, month_start, file_id, source_row,
        {sql.parse_integer("no_of_emp")} AS no_of_emp, coalesce({sql.parse_amount("rent")}, 0) AS rent,
        coalesce({sql.parse_amount("total_exp")}, 0) AS total_exp, versions
    FROM ({_CURRENT_CELLS})"""

EXPENSE_HEADER_AUDIT = f"""
    WITH known AS (
        SELECT file_id, unnest({list(EXPENSE_HEADERS)}) AS header, true AS is_known
        FROM (SELECT DISTINCT file_id FROM expense_sheets)
    ), found AS (
        SELECT file_id, header, count(*) AS times, min(place) AS place
        FROM (
            SELECT file_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS place
            FROM expense_sheets WHERE source_row = 1
        )
        WHERE header IS NOT NULL GROUP BY ALL
    )
    SELECT file_id, header,
        CASE WHEN is_known IS NULL THEN 'unmapped' WHEN times > 1 THEN 'repeated'
            WHEN times IS NULL THEN 'absent' END AS finding,
        CAST(coalesce(times, 0) AS INTEGER) AS occurrences, CAST(place AS INTEGER) AS first_column
    FROM known FULL JOIN found USING (file_id, header) WHERE finding IS NOT NULL"""

EXPENSE_TOTAL_CHECK = f"""
    WITH sums AS (
        SELECT file_id, source_row, total_exp,
            CAST(coalesce({sql.parse_amount("total_exp")}, 0) AS DECIMAL(38, 2)) AS stated_total,
            CAST(coalesce({sql.parse_amount("repair_maintenance_period")}, 0) AS DECIMAL(38, 2)) AS repair,
            coalesce(sum({sql.parse_amount("cell")}), 0) AS category_total,
            count(*) FILTER ({sql.bad_amount("cell")}) AS bad_categories
        FROM ({NAMED_EXPENSE_CELLS}) UNPIVOT INCLUDE NULLS (cell FOR category IN ({_CATEGORIES}))
        GROUP BY file_id, source_row, total_exp, repair_maintenance_period
    )
    SELECT file_id, source_row, stated_total, category_total, repair,
        stated_total - category_total AS gap,
        CAST(bad_categories + if({sql.bad_amount("total_exp")}, 1, 0) AS INTEGER)
            AS unreadable_cells,
        CASE WHEN gap = repair THEN 'repair' WHEN {sql.is_missing("total_exp")} THEN 'no_total'
            WHEN unreadable_cells > 0 THEN 'unreadable' ELSE 'unexplained' END AS cause
    FROM sums WHERE gap <> 0"""

EXPENSE_SPIKES = f"""
    SELECT branch_name, month_start, category, amount, CAST(usual AS DOUBLE) AS usual_amount,
        months_seen
    FROM (
        SELECT *, median(CAST(amount AS DECIMAL(24, 3))) OVER history AS usual,
            count(*) OVER history AS months_seen
        FROM ({_CURRENT_AMOUNTS}) WHERE amount > 0
        WINDOW history AS (PARTITION BY branch_name, category)
    )
    WHERE months_seen >= 6 AND amount > 5 * usual"""

REGION_EXPENSE_BREAKDOWN = f"""
    WITH regions AS (
        SELECT {sql.id_text(sql.strip_whitespace("region_name"))} AS region_name, month_start, category,
            sum(amount) AS amount, sum({sql.parse_integer("no_of_emp")}) AS employees
        FROM ({_CURRENT_AMOUNTS}) GROUP BY 1, 2, 3
    )
    SELECT region_name, month_start, category, amount,
        {sql.safe_divide("amount", "sum(amount) OVER (PARTITION BY region_name, month_start)")}
            AS cost_share,
        {sql.safe_divide("amount", "employees")} AS per_employee
    FROM regions"""
