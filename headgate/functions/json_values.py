"""Strict, type-aware JSON parsing using Spark's variant type.

`from_json` coerces the number 7 to '7' in a string field and ignores trailing text after the object. Validation
needs to detect both cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the first three letters of a variant's SQL type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def parse_object(text: Column) -> Column:
    """Parse `text` into a variant, or return null if it is not exactly one JSON object.

    Spark stops parsing after the first value. To detect trailing content, the text is parsed as `[text, checksum]`:
    the checksum is the second element only if nothing follows the object.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, "$[1]", "string") == checksum,
            F.variant_get(parsed, "$[0]", "variant"),
        )

    # Use `transform` so the JSON is parsed only once even though the result is referenced twice.
    return F.when(
        text.rlike(r"\A\s*\{"), F.transform(F.array(wrapped), unwrap_if_valid)[0]
    )


def may_contain(text: Column, word: str) -> Column:
    """Cheaply prefilter JSON without parsing it. False only if no string in it can equal the alphabetic `word`."""
    return text.contains(f'"{word}"') | text.contains("\\u")


def get_json_field(value: Column, name: str) -> Column:
    """Return the field with exactly this name, or null if it is missing or `value` is not an object."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map of field names to variants. Return null for other types."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    type_map = F.create_map(
        *[F.lit(text) for pair in _JSON_TYPES.items() for text in pair]
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def string_value(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_value(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return F.when(json_type(value) == "number", value.cast("double"))
