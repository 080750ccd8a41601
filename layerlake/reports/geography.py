"""Geospatial brewery reports, computed per day from rows with a non-null id and valid coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    grouping,
    isnull,
    when,
    zeroifnull,
)

from layerlake.breweries import drop_null_ids
from layerlake.functions.cells import AXES
from layerlake.functions.geo import (
    arc_length,
    to_cartesian,
    chord_length,
    has_valid_coordinates,
)
from layerlake.functions.rows import row_hash, single_value_or_null, top_value_by_weight
from layerlake.operators.components import label_components, star_edges
from layerlake.operators.joins import null_safe_join
from layerlake.operators.proximity import RadiusSearch
from layerlake.schemas import COORDINATES, DAY
from layerlake.workspace import materialize

_POSITION = (*COORDINATES, DAY)
_POOLED = 0


def grid_density(rows: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Return the distinct id count and most common type for each non-empty grid cell."""
    cell_cols = [DAY, "cell_x", "cell_y"]
    counts = (
        drop_null_ids(rows)
        .filter(has_valid_coordinates())
        .withColumn("cell_x", floor(col("longitude") * cells_per_degree).cast("int"))
        .withColumn("cell_y", floor(col("latitude") * cells_per_degree).cast("int"))
        .groupingSets(
            [cell_cols, [*cell_cols, "brewery_type"]], *cell_cols, "brewery_type"
        )
        .agg(
            count_distinct("id").alias("ids"),
            (grouping("brewery_type") == 1).alias("all_types"),
        )
    )
    return counts.groupBy(*cell_cols).agg(
        F.max(when(col("all_types"), col("ids"))).alias("brewery_count"),
        top_value_by_weight("brewery_type", "ids").alias("top_type"),
    )


def neighbours(rows: DataFrame, radius_m: float = 1000.0, **tuning: int) -> DataFrame:
    """For each site (an id at a position), count other ids within `radius_m` and find the distance to the nearest.

    The search runs once per position, however many ids share it. Counts of single-site ids are
    additive, so they are pre-aggregated into weights. Each multi-site id keeps its own label, so
    it is counted once even if several of its sites are in range. `tuning` is passed to
    `RadiusSearch`.
    """
    sites = materialize(_get_distinct_positions(rows), "sites").withColumn(
        "owner", row_hash(["id"])
    )
    multi_site_owners = sites.groupBy("owner", DAY).count().filter(col("count") > 1)
    label = when(isnull("count"), _POOLED).otherwise(col("owner"))
    targets = (
        null_safe_join(sites, multi_site_owners, ["owner", DAY], "left")
        .groupBy(*_POSITION, label.alias("label"))
        .agg(count("*").alias("weight"), single_value_or_null("owner").alias("owner"))
    )
    targets = materialize(targets, "targets")
    query_points = targets.groupBy(*_POSITION).agg(
        single_value_or_null("owner").alias("owner")
    )
    search = RadiusSearch([DAY], chord_length(radius_m), **tuning)

    match_count = F.sum(when(col("label") == _POOLED, col("weight")).otherwise(1))
    # A position shared by multiple ids has a null owner, so its matches include each site's own id.
    self_match_count = isnull("owner").cast("long")
    position_stats = (
        search.targets_in_range(
            query_points.withColumns(to_cartesian()),
            targets.withColumns(to_cartesian()),
        )
        .groupBy(*_POSITION, "owner", "label")
        .agg(F.sum("weight").alias("weight"), F.min("distance").alias("distance"))
        .groupBy(*_POSITION, "owner")
        .agg(
            (match_count - self_match_count).alias("others"),
            arc_length(F.min("distance")).alias("nearest_m"),
        )
    )
    return null_safe_join(
        sites, position_stats.drop("owner"), _POSITION, "left"
    ).select(
        DAY,
        "id",
        *COORDINATES,
        zeroifnull("others").alias("neighbour_count"),
        "nearest_m"
    )


def districts(
    rows: DataFrame, walk_m: float = 500.0, min_size: int = 3, **tuning: int
) -> DataFrame:
    """Find clusters of at least `min_size` ids connected by hops of at most `walk_m`, labelled by minimum id.

    Space is divided into blocks small enough that all sites in a block are connected. The graph
    then has one node per block and bounded degree, regardless of how many breweries a block holds.
    `tuning` is passed to `RadiusSearch`.
    """
    search = RadiusSearch([DAY], chord_length(walk_m), **tuning)
    sites = (
        materialize(_get_distinct_positions(rows), "sites")
        .withColumns(to_cartesian())
        .withColumn("block", search.block())
    )
    proximity_edges = search.linked_owners(
        sites.select(DAY, *AXES, col("block").alias("owner")).distinct()
    )
    same_id_edges = star_edges(sites, ["id", DAY], "block").drop("id")
    members = label_components(
        sites.select(DAY, "id", "block"),
        "block",
        proximity_edges.unionByName(same_id_edges),
        [DAY],
    )
    members = members.drop("block").distinct()
    district_stats = members.groupBy("component", DAY).agg(
        F.min("id").alias("district_id"), count("*").alias("district_size")
    )
    return null_safe_join(
        members,
        district_stats.filter(col("district_size") >= min_size),
        ["component", DAY],
    ).drop("component")


def _get_distinct_positions(rows: DataFrame) -> DataFrame:
    return (
        drop_null_ids(rows)
        .filter(has_valid_coordinates())
        .select(DAY, "id", *COORDINATES)
        .distinct()
    )
