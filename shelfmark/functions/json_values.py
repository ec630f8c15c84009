"""Parse schemaless JSON into VARIANT values without losing numeric precision.

VARIANT converts numbers with an exponent or more than 38 digits to doubles. To avoid this, numbers are
expanded to plain notation before parsing, and any that remain too long become sentinel-prefixed strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    expr,
    from_json,
    greatest,
    is_variant_null,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rtrim,
    schema_of_variant,
    split,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfmark.functions.values import as_column, evaluate_once

_END_SENTINEL = "shelfmark: end of text"

# U+FDD0 and U+FFFF are noncharacters, which Unicode reserves for internal use.
_NUMBER_SENTINEL = "\ufdd0shelfmark: number "

_MAX_DIGITS = 38

# Numbers that would need more padding zeros than this use exponent notation.
_MAX_ZEROS = 1000

_MAYBE_UNSAFE_NUMBER_PATTERN = (
    rf"[0-9](?:[eE][-+]?[0-9]++|[.0-9]{{{_MAX_DIGITS},}}+)(?![^\s,\]}}])"
)
_UNSAFE_NUMBER_PATTERN = rf"\A(?:.{{{_MAX_DIGITS + 1},}}|.*e.*)"
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.0-9eE]++(?:\s*+:)?|[^-+.0-9eE"]++'
_NUMBER_PATTERN = (
    r"\A(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([-+]?0*[0-9]{1,18}))?\z"
)


def parse_json(text: Column | str) -> Column:
    """Parse a string into a VARIANT, returning null unless it is exactly one JSON value.

    `try_parse_json` ignores trailing content after the first value. To detect it, the input is
    parsed as the first element of an array whose second element must be the end sentinel.
    """
    wrapped = try_parse_json(
        concat(lit("["), _normalize_json_numbers(text), lit(f',"{_END_SENTINEL}"]'))
    )
    return evaluate_once(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def parse_json_array(text: Column | str) -> Column:
    """Parse a string into an array of VARIANTs, returning null unless it is exactly one JSON array.

    Elements are parsed individually, so the VARIANT size limit doesn't apply to the whole array.
    """
    wrapped = from_json(
        concat(
            lit('{"items":'),
            _normalize_json_numbers(text),
            lit(f',"mark":"{_END_SENTINEL}"}}'),
        ),
        "items ARRAY<VARIANT>, mark STRING",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return evaluate_once(
        wrapped, lambda parsed: when(parsed["mark"] == _END_SENTINEL, parsed["items"])
    )


def to_canonical_json(value: Column | str) -> Column:
    """Serialize to compact JSON with keys sorted by code point, non-ASCII unescaped, and 3.0 or 3e0 as 3."""

    def canonicalize(text: Column) -> Column:
        # Spark sorts keys by UTF-16 code unit. Prefix non-BMP characters with U+FFFF so they sort last.
        escaped = regexp_replace(
            regexp_replace(text, "\uffff", "\uffff!"), r"[^\x00-\uFFFF]", "\uffff$0"
        )
        sorted_json = regexp_replace(
            to_json(F.parse_json(escaped)), "(\uffff)!|\uffff", "$1"
        )
        return regexp_replace(sorted_json, f'"{_NUMBER_SENTINEL}([-.0-9e]++)"', "$1")

    return evaluate_once(
        to_json(value),
        lambda text: when(text.rlike(r"[\uE000-\uFFFF]"), canonicalize(text)).otherwise(
            text
        ),
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    type_names = expr(
        "map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null',"
        " 'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"
    )
    type_name = try_element_at(type_names, substring(schema_of_variant(value), 1, 3))
    has_sentinel = try_variant_get(value, "$", "string").startswith(_NUMBER_SENTINEL)
    return evaluate_once(
        type_name,
        lambda name: when((name == "string") & has_sentinel, "number").otherwise(name),
    )


def json_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    text = try_variant_get(value, "$", "string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_NUMBER_SENTINEL),
        text,
    )


def json_double(number: Column) -> Column:
    """Convert a JSON number to the nearest double."""
    return coalesce(
        number.try_cast("double"), to_canonical_json(number).try_cast("double")
    )


def json_text(value: Column) -> Column:
    """Convert a value to text. Strings are unchanged, JSON null becomes null and other types become compact JSON."""
    return coalesce(
        json_string(value), when(~is_variant_null(value), to_canonical_json(value))
    )


def json_members(value: Column | str) -> Column:
    """Return the members of a JSON object as a map, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_elements(value: Column | str) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def get_json_string(text: Column | str, key: str) -> Column:
    """Extract the string at a top-level JSON key, or return null if it is missing or not a string."""
    return evaluate_once(
        try_variant_get(parse_json(text), f'$["{key}"]', "variant"), json_string
    )


def _normalize_json_numbers(text: Column | str) -> Column:
    """Rewrite JSON numbers so that VARIANT stores them losslessly. Invalid JSON stays invalid."""

    def normalize_token(token: Column) -> Column:
        parts = split(regexp_replace(token, _NUMBER_PATTERN, "$1,$2,$3,$4"), ",")
        encoded = regexp_replace(
            evaluate_once(parts, _format_canonical_number),
            _UNSAFE_NUMBER_PATTERN,
            f'"{_NUMBER_SENTINEL}$0"',
        )
        return when(token.rlike(_NUMBER_PATTERN), encoded).otherwise(token)

    text = as_column(text)
    normalized = array_join(
        transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), normalize_token), ""
    )
    return when(text.rlike(_MAYBE_UNSAFE_NUMBER_PATTERN), normalized).otherwise(text)


def _format_canonical_number(parts: Column) -> Column:
    """Build a number's canonical string from its sign, integer part, fraction and exponent."""
    zero = lit("0")
    padded = ltrim(concat(parts[1], parts[2]), zero)
    digits = rtrim(padded, zero)

    def format_digits(point_pos: Column) -> Column:
        """Format the unsigned number with `point_pos` digits before the decimal point."""
        num_zeros = point_pos - length(digits)
        return (
            when(
                greatest(num_zeros, -point_pos) > _MAX_ZEROS,
                concat_ws("e", digits, num_zeros),
            )
            .when(num_zeros >= 0, concat(digits, repeat(zero, num_zeros)))
            .when(point_pos <= 0, concat(lit("0."), repeat(zero, -point_pos), digits))
            .otherwise(
                concat_ws(".", left(digits, point_pos), substr(digits, point_pos + 1))
            )
        )

    point_pos = (
        length(padded) - length(parts[2]) + coalesce(parts[3].try_cast("long"), lit(0))
    )
    return when(digits == "", zero).otherwise(
        concat(parts[0], evaluate_once(point_pos, format_digits))
    )
