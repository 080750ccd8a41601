"""Strict parsing of response bodies as JSON arrays of objects. All expressions run in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from layerlake.schemas import schema_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The number and string tokens of the JSON grammar.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Unicode noncharacters, which the standard reserves for a program's internal use.
_NUMBER_MARKER = "\ufdd0"
_SENTINEL_FIELD = "\ufdd1"


def _parse_object_array(body: Column, element_type: MapType | StructType) -> Column:
    """Parse `body`, returning null unless the entire input is a single JSON array of objects.

    `from_json` accepts a single object as an array and ignores text after the first value. To
    reject both, wrap the body in an outer array and append its hash as a sentinel that the body
    cannot forge. The body is valid only if the next parsed element is exactly that sentinel.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(
        lit("["), body, lit(f',[{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}]]')
    )
    if isinstance(element_type, StructType):
        element_type = schema_of(element_type, **{_SENTINEL_FIELD: StringType()})

    def is_valid(parsed: Column) -> Column:
        has_sentinel = get(get(parsed, 1), 0)[_SENTINEL_FIELD] == sentinel
        return (size(parsed) == 2) & has_sentinel & forall(get(parsed, 0), isnotnull)

    return get(
        get(
            F.filter(
                array(
                    from_json(
                        wrapped,
                        ArrayType(ArrayType(element_type)),
                        _STRICT_JSON_OPTIONS,
                    )
                ),
                is_valid,
            ),
            0,
        ),
        0,
    )


def _parse_objects_as_string_maps(body: Column) -> Column:
    """Parse `body` into string maps using `_parse_object_array`, keeping the last value of each duplicate key."""

    def deduplicate_keys(fields: Column) -> Column:
        keys = map_keys(fields)

        def is_last(entry: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(
            has_duplicates, map_from_entries(F.filter(map_entries(fields), is_last))
        ).otherwise(fields)

    return transform(
        _parse_object_array(body, MapType(StringType(), StringType())), deduplicate_keys
    )


def object_count(body: Column) -> Column:
    """Count the objects in `body`, or return null if it is not a JSON array of objects."""
    return array_size(_parse_object_array(body, schema_of())).cast("long")


def parse_objects_as_structs(body: Column, field_names: Sequence[str]) -> Column:
    """Parse `body` into structs of strings. Fields are matched by exact name; unlisted fields are dropped."""
    return _parse_object_array(
        body, schema_of(**{name: StringType() for name in field_names})
    )


def number_from_text(text: Column) -> Column:
    """Parse a JSON number as a double. Return null for any other text, such as `12,5` or `NaN`."""
    return when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), text.try_cast("double"))


def objects_as_maps(body: Column) -> Column:
    """Parse the objects in `body` into maps of all their fields. Read the values with `source_text`.

    Numbers are wrapped in marked strings first, because the parser would normalize `4.50` to `4.5`.
    """
    next_number_pattern = (
        rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)((?>{_NUMBER_PATTERN}))(?!\s*:)'
    )
    return _parse_objects_as_string_maps(
        regexp_replace(body, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')
    )


def source_text(value: Column) -> Column:
    """Return an `objects_as_maps` value as a decoded string, a verbatim number or boolean, or compact JSON."""
    unmarked = regexp_replace(
        value,
        rf'\A{_NUMBER_MARKER}({_NUMBER_PATTERN})\z|"{_NUMBER_MARKER}({_NUMBER_PATTERN})"',
        "$1$2",
    )
    return when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)


def objects_as_tagged_maps(body: Column) -> Column:
    """Parse `body` into maps that preserve each value's JSON type; see `infer_value_type` and `field_name`.

    A space is inserted after every quote. It is ignored between tokens but gives every string,
    and no other value, a leading space. This distinguishes `"12"` from `12` after decoding.
    """
    return _parse_objects_as_string_maps(replace(body, lit('"'), lit('" ')))


def field_name(tagged_key: Column) -> Column:
    """Recover the original field name from an `objects_as_tagged_maps` key."""
    return replace(substr(tagged_key, lit(2)), lit('" '), lit('"'))


def infer_value_type(tagged_value: Column) -> Column:
    """Infer the Spark type name of an `objects_as_tagged_maps` value. Return null for a JSON null."""
    return (
        when(tagged_value.isNull(), None)
        .when(tagged_value.startswith(" "), "string")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.startswith("{"), "struct")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike(r"\A-?[0-9]+\z"), "bigint")
        .otherwise("double")
    )
