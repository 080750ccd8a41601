"""Entity resolution: merge listings that describe the same brewery into one golden record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    inline,
    length,
    lit,
    min_by,
    nullif,
    regexp_replace,
    sort_array,
    split,
    struct,
    unix_date,
    when,
    xxhash64,
)

from layerlake.breweries import drop_null_ids
from layerlake.functions.geo import has_valid_coordinates, spatial_blocking_keys
from layerlake.functions.text import (
    STOP_WORD_PATTERN,
    composite_key,
    is_blank,
    match_key,
    tokenize_name,
    phone_key,
)
from layerlake.operators.components import label_components, star_edges
from layerlake.operators.conform import drop_null_rows
from layerlake.operators.joins import null_safe_join
from layerlake.operators.similarity import find_similar_texts
from layerlake.schemas import CLEAN_FIELDS, COORDINATES, DAY, GROUP
from layerlake.workspace import materialize

# The tokens that differ between two names must have this many characters for each edit allowed.
_LETTERS_PER_EDIT = 4

_ATTRIBUTE_COLUMNS = tuple(name for name in CLEAN_FIELDS if name != "id")


def resolve_businesses(silver_df: DataFrame) -> DataFrame:
    """Return the latest row for each id with its `business_id`, the minimum id among its matched listings.

    Two listings match if their names are equal apart from typos and they share a phone number,
    street address, website or spatial block; if their names are equal and they share a postal
    area; or if they share both phone number and street address, regardless of name. Matches are
    transitive. Outlets of a chain in different cities are not merged, nor are neighbours with
    different names.
    """
    listings = (
        drop_null_ids(silver_df)
        .groupBy("id")
        .agg(
            F.max(struct(col(DAY).alias("last_seen"), *_ATTRIBUTE_COLUMNS)).alias(
                "latest"
            ),
            F.min(DAY).alias("first_seen"),
        )
    )
    listings = materialize(listings.select("id", "first_seen", "latest.*"), "listings")
    blocking_keys = materialize(_get_shared_blocking_keys(listings), "clues")

    representatives = _get_block_representatives(blocking_keys.filter("forgives_typos"))
    fuzzy_matches = find_similar_texts(representatives, ["clue"], "name_key")
    for side, endpoint_col in (("a", "node"), ("b", "other")):
        side_df = representatives.withColumnsRenamed(
            {"name_key": f"text_{side}", "words": f"words_{side}", "id": endpoint_col}
        )
        fuzzy_matches = fuzzy_matches.join(side_df, ["clue", f"text_{side}"])
    fuzzy_matches = fuzzy_matches.filter(
        _differ_by_typos(col("words_a"), col("words_b"), col("edits"))
    )
    edges = (
        star_edges(blocking_keys, ["clue", "name_key"], "id")
        .select("node", "other")
        .union(fuzzy_matches.select("node", "other"))
    )
    return label_components(listings, "id", edges).withColumnRenamed(
        "component", "business_id"
    )


def build_golden_records(listings: DataFrame) -> DataFrame:
    """Build one golden record per business from `resolve_businesses`, with its listing count and date range.

    Survivorship is decided per attribute. Blanks, placeholders and badly formatted names rank
    below any higher-quality value. Ties are broken by highest frequency, then latest `last_seen`,
    then earliest `first_seen`, then shortest name. Related fields, such as longitude and
    latitude, are selected together.
    """
    merged_ids = (
        listings.filter(col("id") != col("business_id"))
        .select("business_id")
        .distinct()
    )
    merged_records = _select_values_by_vote(
        null_safe_join(listings, merged_ids, ["business_id"], "left_semi")
    )
    singletons = null_safe_join(
        listings, merged_ids, ["business_id"], "left_anti"
    ).withColumn("listing_count", lit(1))
    return merged_records.union(singletons.select(*merged_records.columns))


def count_businesses(silver_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the businesses from `resolve_businesses` and their listings per day, type and location.

    Each business is counted once per day, under the type and location of its minimum id listed that day.
    """
    daily_listings = (
        drop_null_ids(silver_df)
        .groupBy(DAY, "id")
        .agg(F.min(struct(*GROUP)).alias("group"))
    )
    return (
        daily_listings.join(listings.select("id", "business_id"), "id")
        .groupBy(DAY, "business_id")
        .agg(min_by("group", "id").alias("group"), count("*").alias("ids"))
        .select(DAY, "group.*", "ids")
        .groupBy(DAY, *GROUP)
        .agg(count("*").alias("business_count"), F.sum("ids").alias("listing_count"))
    )


def _get_block_representatives(blocking_keys: DataFrame) -> DataFrame:
    """Return the minimum id per blocking key and name, deduplicating blocks with identical representatives."""
    representatives = blocking_keys.groupBy("clue", "name_key").agg(
        F.min("id").alias("id"), min_by("words", "id").alias("words")
    )
    block_signatures = representatives.groupBy("clue").agg(
        bit_xor(xxhash64("id")).alias("roster"), F.min("id").alias("first")
    )
    distinct_blocks = (
        block_signatures.groupBy("roster", "first")
        .agg(F.min("clue").alias("clue"))
        .select("clue")
    )
    return materialize(
        null_safe_join(representatives, distinct_blocks, ["clue"], "left_semi"),
        "name-holders",
    )


def _differ_by_typos(
    left_tokens: Column, right_tokens: Column, edit_distance: Column
) -> Column:
    """Check whether the differing tokens of two names are long enough to attribute `edit_distance` to typos.

    Shared tokens such as "Brewing" do not add to the edit budget. Reordered letters match regardless of length.
    """
    left_diff, right_diff = (
        array_join(array_except(a, b), "")
        for a, b in ((left_tokens, right_tokens), (right_tokens, left_tokens))
    )
    is_anagram = sort_array(split(left_diff, "")) == sort_array(split(right_diff, ""))
    is_within_edit_budget = (
        greatest(length(left_diff), length(right_diff))
        >= _LETTERS_PER_EDIT * edit_distance
    )
    has_same_digits = regexp_replace(left_diff, r"\D", "") == regexp_replace(
        right_diff, r"\D", ""
    )
    return has_same_digits & (is_anagram | is_within_edit_budget)


def _select_values_by_vote(listings: DataFrame) -> DataFrame:
    quality_by_fields = {
        ("name",): _name_quality("name"),
        ("brewery_type",): ~is_blank("brewery_type"),
        ("country", "region"): ~is_blank("country") & ~is_blank("region"),
        ("city",): ~is_blank("city"),
        ("postal_code",): ~is_blank("postal_code"),
        ("address_1", "address_2"): ~is_blank("address_1"),
        COORDINATES: has_valid_coordinates().eqNullSafe(True),
        ("phone",): phone_key("phone").isNotNull(),
        ("website_url",): ~is_blank("website_url"),
    }

    def build_candidate(fields: tuple[str, ...], quality: Column) -> Column:
        values = [
            when(lit(name in fields), col(name)).alias(name)
            for name in _ATTRIBUTE_COLUMNS
        ]
        field_group = lit(fields[0]).alias("part")
        return struct(
            field_group,
            quality.cast("int").alias("quality"),
            struct(*values).alias("value"),
        )

    date_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    ranking_key = struct(
        "quality",
        "votes",
        "last_seen",
        -unix_date("first_seen"),
        -length("value.name"),
        "value",
    )
    candidates = inline(
        array(
            *[
                build_candidate(fields, quality)
                for fields, quality in quality_by_fields.items()
            ]
        )
    )
    return (
        listings.select("business_id", "first_seen", "last_seen", candidates)
        .groupBy("business_id", "part", "quality", "value")
        .agg(count("*").alias("votes"), *date_range_aggs)
        .groupBy("business_id", "part")
        .agg(
            F.max(ranking_key)["value"].alias("winner"),
            F.sum("votes").alias("votes"),
            *date_range_aggs,
        )
        .groupBy("business_id")
        .agg(
            *[F.max(f"winner.{name}").alias(name) for name in _ATTRIBUTE_COLUMNS],
            F.max("votes").alias("listing_count"),
            *date_range_aggs,
        )
    )


def _name_quality(name_col: str) -> Column:
    """Score a name, penalizing all-caps words, repeated whitespace and consecutive stop words. Blanks score 0."""
    penalty_patterns = [
        r"\p{Lu}{4}",
        r"\s\s",
        rf"(?i){STOP_WORD_PATTERN} {STOP_WORD_PATTERN}",
    ]
    return when(is_blank(name_col), 0).otherwise(
        1
        + sum(
            (~col(name_col).rlike(pattern)).cast("int") for pattern in penalty_patterns
        )
    )


def _get_shared_blocking_keys(listings: DataFrame) -> DataFrame:
    """Return a row with the listing's `id` and name for each blocking key (`clue`) shared by two or more listings."""
    city_keys = [coalesce(match_key(name), lit("")) for name in ("country", "city")]
    phone = col("phone_key")
    street = match_key("address_1")
    name_key = nullif(array_join("words", ""), lit(""))

    def build_entry(blocking_key: Column, name: Column, allow_typos: bool) -> Column:
        return struct(
            blocking_key.alias("clue"),
            name.alias("name_key"),
            lit(allow_typos).alias("forgives_typos"),
        )

    contacts = {"phone": phone, "street": street, "website": match_key("website_url")}
    fuzzy_match_keys = [
        *[composite_key(kind, *city_keys, value) for kind, value in contacts.items()],
        *spatial_blocking_keys(),
    ]
    entries = [
        *[
            build_entry(blocking_key, name_key, allow_typos=True)
            for blocking_key in fuzzy_match_keys
        ],
        build_entry(
            composite_key("area", *city_keys, match_key("postal_code")),
            name_key,
            allow_typos=False,
        ),
        build_entry(
            composite_key("contact", *city_keys, phone, street),
            lit(""),
            allow_typos=False,
        ),
    ]
    normalized_df = listings.withColumns(
        {"words": tokenize_name("name"), "phone_key": phone_key("phone")}
    )
    keys_df = drop_null_rows(
        normalized_df.select("id", "words", inline(array(*entries))), "clue", "name_key"
    )
    return null_safe_join(
        keys_df,
        keys_df.groupBy("clue").count().filter(col("count") > 1),
        ["clue"],
        "left_semi",
    )
