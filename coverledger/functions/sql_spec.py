"""DuckDB SQL equivalents of the column functions, used by the jobs' ``sql_spec`` modules."""

_SPACE = r"[\s\pZ\x{0B}\x{85}]+"

IS_SALE = "biz_type IN ('N', 'R')"
NET_COMMISSION = "coalesce(sum(payin_amount), 0) - coalesce(sum(payout_amount), 0)"
SALES_METRICS = """
    count(DISTINCT ref_pos_code) AS active_pos, count(nop) AS nop, sum(gross_premium) AS gp,
    sum(payin_amount) AS pii, sum(payout_amount) AS po,
    sum(payin_amount) - sum(payout_amount) AS ret"""
SEGMENT_WEIGHT = """CASE upper(segment)
    WHEN 'HEALTH' THEN 4 WHEN 'LIFE' THEN 2 WHEN 'MOTOR' THEN 1 WHEN 'SME' THEN 2 ELSE 0 END"""
VALID_PINCODE = """
    CASE WHEN regexp_full_match(pincode, ' *[1-9][0-9]{5} *') THEN trim(pincode, ' ') END"""


def strip_whitespace(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def is_missing(expr: str) -> str:
    """Check whether the value is null, empty or ``nan``."""
    return f"coalesce(lower({expr}) IN ('', 'nan'), true)"


def number(expr: str) -> str:
    """Parse the value as a decimal, or return null if it is invalid."""
    text = strip_whitespace(expr)
    return rf"""CASE
        WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?')
            AND abs(try_cast({text} AS DOUBLE)) < 1e15
        THEN try_cast({text} AS DECIMAL(38, 20)) END"""


def parse_amount(expr: str) -> str:
    """Parse the value as an amount rounded to two decimals, or return null if it is invalid."""
    return f"CAST(round({number(expr)}, 2) AS DECIMAL(18, 2))"


def bad_amount(expr: str) -> str:
    """Check whether the value is present but cannot be parsed as a number."""
    return f"(NOT {is_missing(expr)} AND {number(expr)} IS NULL)"


def parse_integer(expr: str) -> str:
    """Parse the value as an integer, truncating toward zero and defaulting to 0."""
    return f"CAST(coalesce(trunc({number(expr)}), 0) AS BIGINT)"


def id_text(expr: str) -> str:
    """Return the value unchanged, or an empty string if it is missing."""
    return f"CASE WHEN {is_missing(expr)} THEN '' ELSE {expr} END"


def normalized_id(expr: str) -> str:
    """Normalize a numeric ID to plain decimal notation, falling back to ``id_text``."""
    return rf"coalesce(regexp_replace(CAST({number(expr)} AS TEXT), '\.?0+$', ''), {id_text(expr)})"


def day(expr: str) -> str:
    """Parse the value as a date, or return null if it is invalid."""
    text = strip_whitespace(expr)
    return rf"""CAST(CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{{4}}')
        THEN try_strptime({text}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) END AS DATE)"""


def month(expr: str) -> str:
    """Parse a month-year value as the first day of that month, falling back to ``day``."""
    text = strip_whitespace(expr)
    return rf"""CAST(CASE
        WHEN regexp_full_match({text}, '[A-Za-z]{{3}}-\d\d')
            THEN try_strptime(replace({text}, '-', '-20'), '%b-%Y')
        WHEN regexp_full_match({text}, '[A-Za-z]{{3}}-\d{{4}}|[A-Za-z]+ \d{{4}}')
            THEN try_strptime({text}, ['%b-%Y', '%b %Y', '%B %Y'])
        ELSE {day(expr)} END AS DATE)"""


def month_start(date: str) -> str:
    """Truncate the date to the first day of its month."""
    return f"CAST(date_trunc('month', {date}) AS DATE)"


def fiscal_year(date: str) -> str:
    """Return the starting year of the date's April-to-March fiscal year."""
    return f"CAST(year({date}) - CAST(month({date}) < 4 AS INTEGER) AS INTEGER)"


def is_person_code(code: str) -> str:
    """Check that the code identifies a person and is not a placeholder."""
    return f"lower({code}) NOT IN ('', '0', 'direct')"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide in double precision, returning null if the divisor is 0."""
    return f"(CAST({dividend} AS DOUBLE) / CAST(nullif({divisor}, 0) AS DOUBLE))"


def efficiency(retention: str, salary: str) -> str:
    """Return retention / salary rounded half-even to two decimals, or 0 if it is undefined."""
    return f"(round_even(coalesce({safe_divide(retention, salary)}, 0) * 100, 0) / 100 + 0.0)"


def band(value: str) -> str:
    """Classify an efficiency value as poor, average or good."""
    return f"CASE WHEN {value} <= 0 THEN 'poor' WHEN {value} > 1.99 THEN 'good' ELSE 'average' END"


def most_frequent(table: str, key: str, attribute: str) -> str:
    """Build a subquery for an attribute's mode, correlated by key with the outer alias ``o``."""
    return f"""coalesce((
        SELECT v.{attribute} FROM {table} AS v
        WHERE v.{key} IS NOT DISTINCT FROM o.{key} AND v.{attribute} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown')"""
