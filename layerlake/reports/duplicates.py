"""Duplicate detection for businesses listed under multiple ids, which id validation cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
)

from layerlake.breweries import drop_null_ids
from layerlake.functions.text import composite_key, match_key, phone_key
from layerlake.operators.components import label_components, star_edges
from layerlake.operators.conform import drop_null_rows
from layerlake.operators.joins import null_safe_join, many_to_many_skew_join
from layerlake.operators.similarity import find_similar_texts
from layerlake.schemas import DAY
from layerlake.workspace import materialize

POSTAL_AREA = ("postal_code", "city", "country")


def find_similar_listings(df: DataFrame) -> DataFrame:
    """Find id pairs in the same snapshot and postal area whose names have an edit distance of at most two.

    Listings are first deduplicated within and across snapshots, so each pair of names is compared
    once. Ids are joined only for matching names.
    """
    match_cols = [*POSTAL_AREA, "name"]
    normalized_df = drop_null_ids(df).select(
        "id", DAY, *[match_key(name).alias(name) for name in match_cols]
    )
    listings = (
        drop_null_rows(normalized_df, *match_cols)
        .groupBy(*match_cols, "id")
        .agg(collect_set(DAY).alias("days"))
    )
    listings = materialize(listings, "listings")

    duplicate_names = listings.groupBy(*match_cols).count().filter(col("count") > 1)
    name_pairs = find_similar_texts(listings, POSTAL_AREA, "name").union(
        duplicate_names.select(*POSTAL_AREA, "name", "name", lit(0))
    )
    left_df, right_df = (
        listings.withColumnsRenamed(
            {"name": f"text_{side}", "id": f"id_{side}", "days": f"days_{side}"}
        )
        for side in "ab"
    )
    id_pairs = many_to_many_skew_join(
        null_safe_join(left_df, name_pairs, ["text_a", *POSTAL_AREA]),
        right_df,
        ["text_b", *POSTAL_AREA],
    )
    return (
        id_pairs.filter("id_a < id_b OR (id_a > id_b AND edits > 0)")
        .withColumn(DAY, explode(array_intersect("days_a", "days_b")))
        .groupBy(
            least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias("id_b")
        )
        .agg(F.min("edits").alias("name_edits"), count_distinct(DAY).alias("days"))
    )


def cluster_by_contact(silver_df: DataFrame) -> DataFrame:
    """Cluster ids into connected components linked by shared phone numbers or street addresses."""
    contact_keys = array(
        composite_key("phone", phone_key("phone")),
        composite_key("address", *map(match_key, ("country", "city", "address_1"))),
    )
    contacts = (
        drop_null_ids(silver_df)
        .select("id", "phone", "country", "city", "address_1")
        .distinct()
    )
    contacts = materialize(
        contacts.select("id", explode(contact_keys).alias("key")), "contacts"
    )
    edges = star_edges(drop_null_rows(contacts, "key"), ["key"], "id")
    ids = contacts.select("id").distinct()
    members = label_components(ids, "id", edges).withColumnRenamed(
        "component", "cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return null_safe_join(members, cluster_sizes, ["cluster_id"])
