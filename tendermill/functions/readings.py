"""SQL expressions for strictly parsing raw report fields. Missing or malformed values become null.

Spark's casts accept more than the report format allows (a bare year, zone names, non-ASCII digits), so
each parser validates the format before casting. The processor's canonical format has a fast path.
"""

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_TIMESTAMP_PATTERN = (
    rf"\A\s*({_DATE_PATTERN}(?:{_TIME_PATTERN})?)(?:{_TIMEZONE_PATTERN})?\s*\z"
)
_CANONICAL_TIMESTAMP_PATTERN = r"\A20\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\dZ\z"

_NUMBER_PATTERN = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
# Values that are zero or underflow, such as 0e50 or 1e-99999999. A decimal cast rejects these or expands every digit.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A(?:[+-]?[0.]+[eE].+|[^eE]+[eE]-0*[1-9]\d{4,})\z"


def parse_boolean(text: str) -> str:
    """Parse the exact string TRUE as true and anything else, including null, as false."""
    return f"({text} <=> 'TRUE')"


def parse_local_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp as local time, ignoring any zone or offset. A date alone parses as midnight."""
    return f"""try_cast(
        if({text} RLIKE r'{_CANONICAL_TIMESTAMP_PATTERN}', left({text}, 23), regexp_extract({text}, r'{_TIMESTAMP_PATTERN}', 1))
        AS timestamp_ntz)"""


def parse_double(text: str) -> str:
    """Parse a decimal number with an optional sign and exponent as a double."""
    return f"try_cast(regexp_extract({text}, r'{_NUMBER_PATTERN}', 1) AS double)"


def parse_decimal(text: str, scale: int) -> str:
    """Parse a number in `parse_double` format, rounding half away from zero to `scale` places; null beyond 18 digits."""
    number_text = f"regexp_replace(regexp_extract({text}, r'{_NUMBER_PATTERN}', 1), r'{_ZERO_OR_UNDERFLOW_PATTERN}', '0')"
    return f"try_cast({number_text} AS decimal(18, {scale}))"


def parse_amount(text: str) -> str:
    """Parse an amount rounded to cents. Values that round-trip through the cast skip further validation."""
    direct_cast = f"try_cast({text} AS decimal(18, 2))"
    # A minus sign could start a huge negative exponent, which must not reach the cast.
    is_canonical = f"NOT contains({text}, '-') AND string({direct_cast}) = {text}"
    return f"if({is_canonical}, {direct_cast}, {parse_decimal(text, 2)})"
