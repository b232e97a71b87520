"""SQL expressions for exchange rates. Each payment carries a JSON object of currency units per US dollar.

Parsing this JSON is the most expensive staging step. Nearly all values have the compact form `{"USD":1,"EUR":0.91}`,
which a regex can validate and search several times faster than a strict JSON parse. Only the remaining
values fall back to the parser.
"""

from collections.abc import Mapping

from tendermill.functions import readings

# Currencies the models convert. Amounts in unsupported currencies are divided by the USD rate.
FOREIGN_CURRENCIES = ("EUR", "GBP", "CAD", "MXN")
CURRENCIES = ("USD", *FOREIGN_CURRENCIES)
RATE_SCALE = 3
RATE_TYPE = f"decimal(18, {RATE_SCALE})"

_COMPACT_ENTRY_PATTERN = r'"[A-Z]+":(?:0|[1-9]\d*)(?:\.\d+)?'
_COMPACT_JSON_PATTERN = (
    rf"\A\{{{_COMPACT_ENTRY_PATTERN}(?:,{_COMPACT_ENTRY_PATTERN})*+\}}\z"
)
_LONG_NUMBER_PATTERN = r":\d{15}"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def rate_column(currency: str) -> str:
    """Return the name of the staging column that holds a currency's rate."""
    return f"{currency.lower()}_rate"


def is_compact_json(rates_json: str) -> str:
    """Check whether the rates JSON is in compact form. Null input yields null."""
    return f"({rates_json} RLIKE r'{_COMPACT_JSON_PATTERN}')"


def entries(rates_json: str) -> str:
    """Parse the rates into a map of unquoted strings, or null unless the entire input is a valid JSON object."""
    return f"if({is_compact_json(rates_json)}, from_json({rates_json}, 'map<string, string>'), {_parse_strict_json(rates_json)})"


def is_json_object(rates_json: str) -> str:
    """Check whether the input is a valid JSON object. Null input yields false."""
    return f"if({is_compact_json(rates_json)}, true, {_parse_strict_json(rates_json)} IS NOT NULL)"


def parse_quote(text: str) -> str:
    """Parse a rate at full precision, yielding null unless it is a positive finite number."""
    value = readings.parse_double(text)
    return f"if({value} > 0 AND {value} < double('inf'), {value}, NULL)"


def has_invalid_rate(rates_json: str) -> str:
    """Check whether the input is not a JSON object, or a supported currency's rate is non-numeric or too large."""
    needs_validation = f"(NOT {is_compact_json(rates_json)} OR {rates_json} RLIKE r'{_LONG_NUMBER_PATTERN}')"
    is_unparseable = (
        f"text IS NOT NULL AND {readings.parse_decimal('text', RATE_SCALE)} IS NULL"
    )
    has_unparseable_entry = f"exists(map_values({_filter_supported_currencies(rates_json)}), text -> {is_unparseable})"
    return f"({needs_validation} AND {has_unparseable_entry} IS NOT FALSE)"


def to_compact_json(rates_json: str) -> str:
    """Normalize the rates to the form `extract_rate` expects, or null if the input is not a valid JSON object."""
    rounded = readings.parse_decimal("text", RATE_SCALE)
    normalized = f"to_json(transform_values({_filter_supported_currencies(rates_json)}, (code, text) -> {rounded}))"
    return f"if({is_compact_json(rates_json)}, {rates_json}, {normalized})"


def extract_rate(compact_json: str, currency: str) -> str:
    """Extract a currency's rate, rounded to `RATE_SCALE` decimal places."""
    rate_text = f"""regexp_extract({compact_json}, '"{currency}":([-.0-9]*)', 1)"""
    return f"try_cast({rate_text} AS {RATE_TYPE})"


def to_usd(amount: str, currency: str, rates_by_currency: Mapping[str, str]) -> str:
    """Convert an amount to USD given a rate for each of `CURRENCIES`; null if the required rate is null or zero."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN {rates_by_currency[code]}" for code in FOREIGN_CURRENCIES
    )
    divisor = f"CASE {currency} WHEN 'USD' THEN 1 {when_clauses} ELSE {rates_by_currency['USD']} END"
    return f"try_divide(double({amount}), double({divisor}))"


def _parse_strict_json(rates_json: str) -> str:
    # Quote numbers first so that the parser does not round them to doubles.
    quoted = f"""regexp_replace({rates_json}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    # from_json ignores trailing content after the first value. To reject it, embed the input as both
    # an array element and an object member: only a single JSON value is valid in both positions.
    wrapped = (
        f"""concat('{{"element":[', {rates_json}, '],"member":', {quoted}, '}}')"""
    )
    parsed = f"from_json({wrapped}, 'member map<string, string>, broken string', {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), parsed -> if(parsed.broken IS NULL, parsed.member, NULL))[0]"


def _filter_supported_currencies(rates_json: str) -> str:
    codes = ", ".join(f"'{code}'" for code in CURRENCIES)
    return f"map_filter({_parse_strict_json(rates_json)}, (code, text) -> code IN ({codes}))"
