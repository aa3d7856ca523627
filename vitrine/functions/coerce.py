"""Text-to-type conversions with NULL on failure, and calendar helpers.

Readers first check the text shape with a regular expression and then use
``try_cast``, so malformed input yields NULL instead of failing the job under
ANSI mode, and Spark's lenient extras (exponents, 'yes' as true, ISO 'T'
separators) are not accepted where the warehouse does not allow them.
Functions ending in ``_sql`` take and return SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z ends the text; $ would also match before a final line break. SQL text needs the backslash twice.
INTEGER_PATTERN = r"^[+-]?[0-9]+\\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\\z"


def read_int_sql(x: str) -> str:
    """Optional sign and digits, surrounding spaces ignored; anything else or overflow is NULL."""
    return f"CASE WHEN trim({x}) RLIKE '{INTEGER_PATTERN}' THEN try_cast(trim({x}) AS INT) END"


def read_money_sql(x: str) -> str:
    """Plain decimal with a dot as decimal(12,2); a decimal comma or other text is NULL."""
    return f"CASE WHEN trim({x}) RLIKE '{DECIMAL_PATTERN}' THEN try_cast(trim({x}) AS DECIMAL(12,2)) END"


def read_whole_number_sql(x: str) -> str:
    """Decimal text rounded half away from zero to 2 places, then truncated toward zero to an int.

    40.0 gives 40, 12.7 gives 12, 12.996 gives 13; values outside the int range give NULL.
    """
    return (
        f"CASE WHEN trim({x}) RLIKE '{DECIMAL_PATTERN}' "
        f"THEN try_cast(try_cast(trim({x}) AS DECIMAL(38,2)) AS INT) END"
    )


def read_flag_sql(x: str) -> str:
    """'true'/'false' in any case, or an integer (true unless zero); anything else is NULL."""
    t = f"lower(trim({x}))"
    return (
        f"CASE WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false "
        f"WHEN {t} RLIKE '^[+-]?0+\\\\z' THEN false WHEN {t} RLIKE '{INTEGER_PATTERN}' THEN true END"
    )


def read_time_sql(x: str) -> str:
    """Text yyyy-MM-dd with optional HH:mm:ss, surrounding spaces ignored; else NULL."""
    return f"CASE WHEN trim({x}) RLIKE '{TIME_PATTERN}' THEN try_cast(trim({x}) AS TIMESTAMP_NTZ) END"


def midnight_sql(x: str) -> str:
    """Cut a timestamp to midnight of its day, keeping the timestamp_ntz type."""
    return f"CAST(to_date({x}) AS TIMESTAMP_NTZ)"


def date_key_sql(x: str) -> str:
    """Integer yyyyMMdd of a date or timestamp; NULL stays NULL."""
    return f"CAST(year({x}) * 10000 + month({x}) * 100 + day({x}) AS INT)"


def read_int(c: str) -> Column:
    return F.expr(read_int_sql(f"`{c}`"))


def read_money(c: str) -> Column:
    return F.expr(read_money_sql(f"`{c}`"))


def read_whole_number(c: str) -> Column:
    return F.expr(read_whole_number_sql(f"`{c}`"))


def read_flag(c: str) -> Column:
    return F.expr(read_flag_sql(f"`{c}`"))


def read_time(c: str) -> Column:
    return F.expr(read_time_sql(f"`{c}`"))


def midnight(ts: Column) -> Column:
    """Cut a timestamp to midnight of its day, keeping the timestamp_ntz type."""
    return F.to_date(ts).cast("timestamp_ntz")


def date_key(c: Column) -> Column:
    """Integer yyyyMMdd of a date or timestamp; NULL stays NULL."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_to_date(k: Column) -> Column:
    """The date an integer yyyyMMdd key stands for."""
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def is_delivered(status: Column) -> Column:
    """Order status, trimmed and ignoring case, is 'delivered'."""
    return F.coalesce(F.lower(F.trim(status)) == "delivered", F.lit(False))


def revenue_eligible(status: Column) -> Column:
    """False for canceled and unavailable orders; true otherwise, including a NULL status."""
    return F.when(F.lower(F.trim(status)).isin("canceled", "unavailable"), F.lit(False)).otherwise(F.lit(True))


def mean_to_cents_sql(total: str, count: str) -> str:
    """``total`` / ``count`` rounded half away from zero to 2 places, in whole numbers, so that it is rounded once only."""
    cents = f"(abs({total}) * 200 + {count}) div (2 * {count})"
    return f"CASE WHEN {count} > 0 THEN CAST(CAST(sign({total}) AS INT) * ({cents}) * 0.01BD AS DECIMAL(38,2)) END"


def growth_label_sql(current: str, previous: str) -> str:
    """Percentage change with a '%' suffix; '0%' when the previous value is 0.

    Rounded to 2 places, then to six significant digits, and written without
    trailing zeros, trailing point or exponent.
    """
    pct = f"round((CAST({current} AS DOUBLE) - {previous}) * 100.0 / {previous}, 2)"
    step = f"pow(10.0D, floor(log10(abs({pct}))) - 5)"
    six = f"CASE WHEN abs({pct}) < 1e4 THEN {pct} ELSE round({pct} / {step}) * {step} END"
    text = f"format_number(({six}) + 0.0D, '0.##')"
    return f"CASE WHEN {previous} = 0 THEN '0%' ELSE concat(CASE WHEN {text} = '-0' THEN '0' ELSE {text} END, '%') END"


def growth_label(current: str, previous: str) -> Column:
    return F.expr(growth_label_sql(f"`{current}`", f"`{previous}`"))
