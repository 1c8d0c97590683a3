"""Numeric helpers that treat null, NaN and infinity as missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

# Matches an ASCII decimal with optional sign, exponent and surrounding whitespace.
_DECIMAL_PATTERN = (
    r"(?U)\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float | None) -> str:
    """Format a finite number or None as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def finite_or_default(value: str, default: float | None = None) -> Column:
    """Return `value` as a double, or `default` if it is null, NaN or infinite."""
    return expr(
        f"IF(abs(double({value})) < double('inf'), {value}, {sql_double(default)})"
    )


def is_infinite(value: str) -> Column:
    """Return whether `value` is positive or negative infinity. The result is never null."""
    return expr(f"abs(double({value})) <=> double('inf')")


def missing_flag(value: str) -> Column:
    """Return 1 if `value` is null, NaN or infinite, else 0."""
    return expr(f"IF(abs(double({value})) < double('inf'), 0, 1)")


def ratio(numerator: str, denominator: str, undefined: float | None = None) -> Column:
    """Return the quotient, or `undefined` for a zero divisor, a missing operand or an overflow."""
    return finite_or_default(f"try_divide({numerator}, {denominator})", undefined)


def growth_rate(current: str, previous: str, undefined: float | None = None) -> Column:
    """Return the relative change from `previous`, or `undefined` if `previous` is zero or missing."""
    return finite_or_default(f"try_divide({current}, {previous}) - 1", undefined)


def clip(value: str, lower: float, upper: float) -> Column:
    """Clip `value` to [lower, upper]. Unlike `least` and `greatest`, this preserves nulls."""
    floor = sql_double(lower)
    ceiling = sql_double(upper)
    return expr(
        f"CASE WHEN {value} < {floor} THEN {floor} WHEN {value} > {ceiling} THEN {ceiling} ELSE {value} END"
    )


def rescale(value: str, min_value: float | None, max_value: float | None) -> Column:
    """Min-max scale `value` from its observed range to [0, 1]. Return 0.5 if it is constant."""
    if min_value == max_value:
        return lit(0.5)
    return expr(
        f"({value} - {sql_double(min_value)}) / ({sql_double(max_value)} - {sql_double(min_value)})"
    )


def parse_number(text: str) -> Column:
    """Parse `text` as a finite number, or return null. A plain cast would also accept `1d` and `inf`."""
    return finite_or_default(
        f"double(nullif(regexp_extract({text}, r'{_DECIMAL_PATTERN}', 1), ''))"
    )


def to_exact_int(value: str) -> Column:
    """Cast `value` to a 32-bit integer, or return null if it has a fractional part or is out of range."""
    return expr(f"IF({value} = rint({value}), try_cast({value} AS INT), NULL)")
