"""People dimension, duplicate detection and entity resolution for player ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.dates import date_from_parts
from pennant.functions.fields import parse_iso_or_us_date
from pennant.functions.text import has_text
from pennant.operators.components import connected_components
from pennant.operators.edit_distance import find_similar_pairs
from pennant.operators.joins import null_safe_join, union_by_name
from pennant.quality.gate import drop_null_keys
from pennant.sources.workspace import materialize

BIRTH_COLUMNS = ("birthyear", "birthmonth", "birthday", "birthcity")
EXTERNAL_ID_COLUMNS = ("retroid", "bbrefid")


def people_dimension(people: DataFrame) -> DataFrame:
    """Return one row per player id, with a full name, parsed dates and a flag for conflicting source rows."""
    distinct_people = (
        drop_null_keys(people, ["playerid"])
        .groupBy(*people.columns)
        .agg(F.count("*").alias("n_copies"))
    )
    name_parts = [
        F.nullif(F.trim(name), F.lit("")) for name in ("namefirst", "namelast")
    ]
    normalized = distinct_people.select(
        "playerid",
        "n_copies",
        F.nullif(F.concat_ws(" ", *name_parts), F.lit("")).alias("name"),
        date_from_parts("birthyear", "birthmonth", "birthday").alias("birth"),
        *[
            parse_iso_or_us_date(date_col).alias(date_col)
            for date_col in ("debut", "finalgame")
        ],
    )
    return normalized.groupBy("playerid").agg(
        F.min("name").alias("full_name"),
        F.min("birth").alias("birth_date"),
        F.min("debut").alias("debut_date"),
        F.max("finalgame").alias("final_date"),
        F.sum("n_copies").alias("n_rows"),
        (F.count("*") > 1).alias("conflicting"),
    )


def find_duplicate_candidates(people: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find player id pairs with the same birth date and city and a name edit distance of at most `max_edits`."""
    normalized_name = F.concat_ws(
        " ", F.lower(F.trim("namefirst")), F.lower(F.trim("namelast"))
    )
    player_names = drop_null_keys(
        people, ["playerid", "namefirst", "namelast", *BIRTH_COLUMNS]
    ).select(
        F.struct(*BIRTH_COLUMNS).alias("birth"),
        normalized_name.alias("name"),
        "playerid",
    )
    # Deduplicate names so each is matched once, regardless of how many ids share it.
    name_counts = materialize(player_names.groupBy("birth", "name").count())
    fuzzy_matches = find_similar_pairs(
        name_counts.drop("count"), "birth", "name", max_edits
    ).filter(F.col("distance") > 0)
    # Most names occur in only one row. Skip those, since a self-match would produce no id pairs.
    exact_matches = name_counts.filter(F.col("count") > 1).selectExpr(
        "birth", "name AS name_a", "name AS name_b", "0 AS distance"
    )

    matches = union_by_name([fuzzy_matches, exact_matches])
    for side in ("a", "b"):
        # Force a sort-merge join: Spark's size estimate is unreliable here, and it might broadcast the whole table.
        id_lookup = (
            player_names.distinct()
            .toDF("birth", f"name_{side}", f"id_{side}")
            .hint("merge")
        )
        matches = null_safe_join(matches, id_lookup, ["birth", f"name_{side}"])
    return (
        matches.filter(F.col("id_a") != F.col("id_b"))
        .groupBy(
            F.least("id_a", "id_b").alias("playerid_a"),
            F.greatest("id_a", "id_b").alias("playerid_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def resolve_identities(people: DataFrame) -> DataFrame:
    """Group player ids that are linked, directly or transitively, by shared external ids.

    The `group_id` is the lowest player id in the group. An unlinked id forms a singleton group.
    """
    players = people.filter(has_text("playerid"))
    external_keys = ["register", "outside_id"]
    external_ids = players.unpivot(
        "playerid", list(EXTERNAL_ID_COLUMNS), *external_keys
    ).filter(has_text("outside_id"))

    # Link all players sharing an external id to one anchor, which connects them without generating every pair.
    anchors = external_ids.groupBy(*external_keys).agg(
        F.min("playerid").alias("anchor"), F.max("playerid").alias("last")
    )
    shared_ids = anchors.filter(F.col("anchor") != F.col("last")).drop("last")
    edges = null_safe_join(external_ids, shared_ids, external_keys).filter(
        F.col("playerid") != F.col("anchor")
    )
    components = connected_components(edges.select("playerid", "anchor"))

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    player_groups = null_safe_join(components, groups, ["component"]).withColumnRenamed(
        "node", "playerid"
    )
    return (
        players.select("playerid")
        .distinct()
        .join(player_groups, "playerid", "left")
        .select(
            "playerid",
            F.coalesce("group_id", "playerid").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
