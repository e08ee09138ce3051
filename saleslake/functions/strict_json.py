"""Strict JSON parsing on top of Spark's VARIANT type.

``from_json`` accepts single quotes and discards an entire array if one element has the wrong type.
The VARIANT parser does neither, but it ignores trailing content after the first value. To detect
that, the input is wrapped in a two-element array ending in a sentinel. The sentinel is parsed as
the second element only if the input is exactly one well-formed value.

``parse_value`` and ``parse_object`` return this wrapper array; the other functions consume it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    create_map,
    format_string,
    get,
    lit,
    md5,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

# Second element of the wrapper array. Any string unlikely to appear in malformed input works.
_END_SENTINEL = "end-of-text-5c1d7e0b92af4e63"
_SENTINEL_SUFFIX = f',"{_END_SENTINEL}"]'
_VALUE_PATH = "$[0]"

# Match the suffix of a Spark-formatted double (100.0, 1.0E-7) and the tokens of serialized JSON.
_DOUBLE_SUFFIX_PATTERN = r"(\.0|E-?\d+)"
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-\d.E]*+|[^-"\d]++'

# Match JSON strings, other scalars, and arrays or objects that contain only placeholders. The
# placeholders are \x01 for a string and \x02 for any other value; JSON never has them unescaped.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?|true|false|null"
_ANY, _PAIR = r"[\x01\x02]", r"\x01:[\x01\x02]"
_FLAT_CONTAINER_PATTERN = (
    rf"\[(?:{_ANY}(?:,{_ANY})*+)?\]|\{{(?:{_PAIR}(?:,{_PAIR})*+)?\}}"
)

_PARSER_LIMIT_MESSAGE = (
    "Well-formed JSON is nested too deeply or is too large for Spark's parser: "
)


def parse_value(text: Column) -> Column:
    """Parse ``text``, returning null unless it is exactly one well-formed JSON value.

    The parser has limits, such as 1,000 nesting levels and 20 million characters per string.
    Well-formed JSON that exceeds them raises an error, since null would misreport it as malformed.
    """
    parsed = try_parse_json(concat(lit("["), text, lit(_SENTINEL_SUFFIX)))
    validated = F.filter(
        array(parsed),
        lambda pair: try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
    )
    limit_error = raise_error(
        concat(lit(_PARSER_LIMIT_MESSAGE), substring(text, 1, 200))
    )
    return coalesce(get(validated, 0), when(_is_well_formed(text), limit_error))


def parse_object(text: Column) -> Column:
    """Parse like ``parse_value``, but return null unless the value is a non-empty object."""
    return when(text.rlike(r'^\s*\{\s*"'), parse_value(text))


def content_hash(parsed: Column) -> Column:
    """Return the hex MD5 of the JSON after normalizing key order, spacing, escapes and numbers."""
    serialized = substr(substring_index(to_json(parsed), _SENTINEL_SUFFIX, 1), lit(2))
    return md5(get(transform(array(serialized), _normalize_numbers), 0))


def stringify_leaves(parsed: Column, schema: DataType) -> Column:
    """Cast the value to the nested structure of ``schema``, with every leaf as a string.

    Fields not in the schema are dropped. A missing or structurally mismatched value becomes null
    without affecting its siblings.
    """
    return try_variant_get(parsed, _VALUE_PATH, _string_schema_ddl(schema))


def members(parsed: Column) -> Column:
    """Return an object's top-level fields as a map from name to VARIANT."""
    return try_variant_get(parsed, _VALUE_PATH, "map<string,variant>")


def type_name(member: Column) -> Column:
    """Return a ``members`` value's JSON type: string, number, boolean, list, object or null."""
    prefixes = {
        "STR": "string",
        "BOO": "boolean",
        "ARR": "list",
        "OBJ": "object",
        "VOI": "null",
    }
    type_names = create_map(*[lit(text) for pair in prefixes.items() for text in pair])
    prefix = substring(schema_of_variant(member), 1, 3)
    return coalesce(try_element_at(type_names, prefix), lit("number"))


def _is_well_formed(text: Column) -> Column:
    """Validate JSON of any size or depth by reducing it bottom-up to a single placeholder."""
    masked = regexp_replace(
        regexp_replace(text, _STRING_PATTERN, "\x01"), _SCALAR_PATTERN, "\x02"
    )
    structure = regexp_replace(masked, r"[ \t\r\n]+", "")

    def collapse_level(acc: Column, _: Column) -> Column:
        collapsed = regexp_replace(acc, _FLAT_CONTAINER_PATTERN, "\x02")
        return when(is_single_value(acc), acc).when(
            acc.rlike(_FLAT_CONTAINER_PATTERN), collapsed
        )

    def is_single_value(acc: Column) -> Column:
        return acc.isin("\x01", "\x02")

    brackets = regexp_extract_all(text, lit(r"[\[{]"), 0)
    return ~text.rlike(_ANY) & aggregate(
        brackets, structure, collapse_level, is_single_value
    )


def _normalize_numbers(printed: Column) -> Column:
    """Rewrite every number in serialized JSON as a plain decimal without trailing zeros.

    Spark already does this, except in the rare case where the source used exponent notation.
    """

    def normalize_token(token: Column) -> Column:
        # 340 decimal places are enough for any double. Adding 0.0 normalizes -0.0 to 0.0.
        digits = format_string("%.340f", token.try_cast("double") + 0.0)
        is_double = token.rlike(_DOUBLE_SUFFIX_PATTERN + "$")
        return when(is_double, regexp_replace(digits, r"\.?0+$", "")).otherwise(token)

    tokens = regexp_extract_all(printed, lit(_TOKEN_PATTERN), 0)
    normalized = array_join(transform(tokens, normalize_token), "")
    return when(
        printed.rlike(_DOUBLE_SUFFIX_PATTERN + r"[,}\]]"), normalized
    ).otherwise(printed)


def _string_schema_ddl(schema: DataType) -> str:
    if isinstance(schema, ArrayType):
        return f"array<{_string_schema_ddl(schema.elementType)}>"
    if isinstance(schema, StructType):
        fields = ",".join(
            f"`{field.name}`:{_string_schema_ddl(field.dataType)}" for field in schema
        )
        return f"struct<{fields}>"
    return "string"
