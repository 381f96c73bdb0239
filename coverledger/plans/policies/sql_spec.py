"""DuckDB SQL reference implementations of the policy jobs."""

from coverledger.functions import sql_spec as sql

PARSED_EXPORTS = f"""
    SELECT row_id, source_file, source_row, received_at, biz_type, d_branch,
        {sql.normalized_id("e.c_no")} AS c_no,
        {sql.id_text("e.inst_no")} AS inst_no,
        {sql.normalized_id("e.c_no")} || {sql.id_text("e.inst_no")} AS pk,
        {sql.id_text("e.policy_no")} AS policy_no,
        CASE e.rm_code WHEN 'DIRECT' THEN '0' ELSE e.rm_code END AS rm_code,
        CASE e.ref_pos_code WHEN 'DIRECT' THEN '0' ELSE e.ref_pos_code END AS ref_pos_code,
        {sql.day("e.start_date")} AS start_date,
        {sql.day("e.expiry_date")} AS expiry_date,
        {sql.day("e.tp_expiry_date")} AS tp_expiry_date,
        {sql.parse_amount("e.gross_premium")} AS gross_premium,
        {sql.parse_amount("e.payin_amount")} AS payin_amount,
        {sql.parse_amount("e.payout_amount")} AS payout_amount,
        CASE WHEN NOT {sql.is_missing("e.nop")} THEN 0 END AS nop,
        {sql.bad_amount("e.gross_premium")} OR {sql.bad_amount("e.payin_amount")}
            OR {sql.bad_amount("e.payout_amount")} AS is_bad
    FROM policy_exports AS e"""

_ACCEPTED_EXPORTS = f"""
    SELECT * FROM ({PARSED_EXPORTS}) QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY source_file)"""

MARKED_COLUMNS = ", ".join(
    f"coalesce('~' || nullif(CAST({name} AS TEXT), ''), '') AS {name}"
    for name in "c_no inst_no pk policy_no start_date expiry_date tp_expiry_date".split()
)

POLICY_EXPORT_PREP = f"""
    SELECT row_id, source_file, {MARKED_COLUMNS}, gross_premium, payin_amount, payout_amount,
        CAST(payin_amount - payout_amount AS DECIMAL(18, 2)) AS retention, nop,
        '2026-03-01' AS entry_date_db
    FROM ({_ACCEPTED_EXPORTS})"""

CONTROL_METRICS = """
    if(bool_or(is_bad), 'failed', 'ok') AS status, count(*) AS records,
    count(*) FILTER (is_bad) AS bad_rows, min(source_row) FILTER (is_bad) AS first_bad_row,
    if(status = 'ok', coalesce(sum(gross_premium), 0), NULL) AS total_premium,
    if(status = 'ok', coalesce(sum(payin_amount), 0), NULL) AS total_payin,
    if(status = 'ok', coalesce(sum(payout_amount), 0), NULL) AS total_payout,
    if(status = 'ok', coalesce(sum(payin_amount - payout_amount), 0), NULL) AS total_retention"""

POLICY_EXPORT_CONTROL_TOTALS = f"""
    SELECT source_file, {CONTROL_METRICS} FROM ({PARSED_EXPORTS}) GROUP BY source_file"""

POLICY_EXPORT_REJECTS = f"""
    SELECT row_id, column_name,
        CASE WHEN column_name IN ('c_no', 'inst_no') THEN 'missing_key'
            WHEN column_name LIKE '%date' THEN 'bad_date' ELSE 'bad_amount' END AS problem,
        raw_text, source_file, source_row
    FROM policy_exports UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
        c_no, inst_no, start_date, expiry_date, tp_expiry_date,
        gross_premium, payin_amount, payout_amount))
    WHERE CASE problem
        WHEN 'missing_key' THEN {sql.is_missing("raw_text")}
        WHEN 'bad_amount' THEN {sql.bad_amount("raw_text")}
        ELSE NOT {sql.is_missing("raw_text")} AND {sql.day("raw_text")} IS NULL
            AND NOT (column_name = 'tp_expiry_date' AND raw_text IN ('blank', 'empty')) END"""

BRANCH_CSV_EXTRACT = """
    SELECT row_id, nullif(c_no, '') AS c_no, nullif(inst_no, '') AS inst_no,
        nullif(policy_no, '') AS policy_no, nullif(start_date, '') AS start_date,
        nullif(gross_premium, '') AS gross_premium, nullif(rm_name, '') AS rm_name,
        nullif(pincode, '') AS pincode, nullif(remarks, '') AS remarks
    FROM policy_exports WHERE d_branch = 'Head Office'"""

POLICY_TABLE_LOAD = f"""
    SELECT row_id, nullif(pk, '') AS pk, rm_code, ref_pos_code, start_date AS start_date_a,
        tp_expiry_date, strftime(start_date, '%b-%y') AS month_period, nop, gross_premium,
        payin_amount, payout_amount,
        CAST(payin_amount - payout_amount AS DECIMAL(18, 2)) AS retention
    FROM ({_ACCEPTED_EXPORTS})"""

POLICY_TABLE_UPSERT = f"""
    WITH versions AS (
        SELECT pk, true AS is_export, received_at, row_id AS source_id,
            start_date AS start_date_a, gross_premium, payin_amount, payout_amount
        FROM ({_ACCEPTED_EXPORTS}) WHERE c_no <> ''
        UNION ALL
        SELECT {sql.normalized_id("c_no")} || {sql.id_text("inst_no")}, false, NULL, load_id,
            start_date_a, gross_premium, payin_amount, payout_amount
        FROM policy_facts WHERE NOT {sql.is_missing("c_no")}
    )
    SELECT pk,
        CASE WHEN NOT is_export THEN 'kept'
            WHEN bool_and(is_export) OVER (PARTITION BY pk) THEN 'inserted'
            ELSE 'updated' END AS outcome,
        source_id, start_date_a, gross_premium, payin_amount, payout_amount
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY pk ORDER BY is_export DESC, received_at DESC, source_id DESC) = 1"""

POLICY_DUPLICATE_KEYS = """
    WITH keyed AS (
        SELECT concat(c_no, inst_no) AS pk, (coalesce(c_no, ''), coalesce(inst_no, '')) AS pair,
            load_id, gross_premium, row_number() OVER (PARTITION BY pk ORDER BY load_id) AS nth
        FROM policy_facts
    )
    SELECT pk, count(*) AS row_count, count(*) - 1 AS surplus_rows,
        count(DISTINCT pair) AS distinct_pairs, count(DISTINCT pair) > 1 AS is_collision,
        min(load_id) AS first_load_id,
        coalesce(sum(gross_premium) FILTER (nth > 1), 0) AS surplus_premium
    FROM keyed GROUP BY pk HAVING count(*) > 1"""

POLICY_KEEP_FIRST = """
    SELECT load_id, c_no, inst_no, entry_date_db, gross_premium,
        if(c_no <> '', count(*) OVER (PARTITION BY c_no, inst_no), 1) AS copies
    FROM policy_facts
    QUALIFY coalesce(c_no, '') = ''
        OR row_number() OVER (PARTITION BY c_no, inst_no ORDER BY entry_date_db, load_id) = 1"""

POLICY_VERSION_HISTORY = f"""
    WITH compared AS (
        SELECT *, (gross_premium, payin_amount, payout_amount) AS amounts,
            amounts IS DISTINCT FROM lag(amounts)
                OVER (PARTITION BY pk ORDER BY received_at, row_id) AS is_change
        FROM ({PARSED_EXPORTS}) WHERE c_no <> '' AND NOT is_bad
    ), numbered AS (
        SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY pk ORDER BY received_at, row_id)
            AS version_no
        FROM compared
    ), versions AS (
        SELECT *, count(*) OVER (PARTITION BY pk, version_no) AS times_sent
        FROM numbered QUALIFY is_change
    )
    SELECT pk, CAST(version_no AS INTEGER) AS version_no, row_id, gross_premium, payin_amount,
        payout_amount, CAST(received_at AS DATE) AS valid_from,
        lead(valid_from) OVER (PARTITION BY pk ORDER BY version_no) AS valid_to, times_sent
    FROM versions"""
