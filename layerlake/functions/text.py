"""String expressions. Only U+0020 counts as a space; tabs and line breaks are treated as content."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    to_json,
    trim,
    when,
)

ColumnOrName = Column | str

# Stop words ignored in name matching because they vary between listings of the same business.
STOP_WORD_PATTERN = r"\b(?:co|company|gmbh|inc|llc|ltd|the)\b"


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def match_key(text: ColumnOrName) -> Column:
    """Trim and lowercase `text`, returning null if the result is empty."""
    return when(trim(text) != "", lower(trim(text)))


def composite_key(key_type: str, *parts: Column) -> Column:
    """Encode a composite key as an unambiguous string. Return null if any part is null."""
    return when(concat(*parts).isNotNull(), to_json(array(lit(key_type), *parts)))


def join_present(*parts: ColumnOrName, separator: str = " ") -> Column:
    """Concatenate non-null parts, including empty strings, with `separator`. Return null if all are null."""
    return when(coalesce(*parts).isNotNull(), concat_ws(separator, *parts))


def join_padded(*parts: ColumnOrName, separator: str = " ") -> Column:
    """Like `join_present`, but treat null parts as empty strings, preserving their separators."""
    joined = array_join(array(*parts), separator, null_replacement="")
    return when(coalesce(*parts).isNotNull(), joined)


def spelling_key(text: ColumnOrName) -> Column:
    """Normalize Unicode composition, case and spacing so that equivalent spellings share a key.

    Spark has no built-in for Unicode normalization, so this uses a pandas UDF.
    Apply it to distinct values rather than to every row.
    """

    @pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return regexp_replace(trim(lower(normalize_nfc(text))), " +", " ")


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a business name into lowercase alphanumeric tokens, excluding stop words."""
    return regexp_extract_all(
        regexp_replace(lower(name), f"(?U){STOP_WORD_PATTERN}", " "),
        lit(r"[\p{L}\p{N}]+"),
        0,
    )


def website_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a URL, stripping `www.`. The scheme is optional."""
    return regexp_extract(lower(trim(url)), r"^(?:https?://)?(?:www\.)?([^/:?#]*)", 1)


def phone_key(phone: ColumnOrName) -> Column:
    """Normalize a phone number to digits. Return null for placeholders (under seven digits, or all identical)."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return regexp_substr(digits, lit(r"^(?!([0-9])\1*+$)[0-9]{7,}"))
