"""Match players across sources, either through transitive id links or by birth date and name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    lower,
    struct,
    trim,
)

from pressbox.operators.columns import drop_nulls
from pressbox.operators.components import connected_components
from pressbox.operators.dedup import deduplicate_latest
from pressbox.operators.fuzzy import find_fuzzy_matches
from pressbox.operators.joins import join_lookup
from pressbox.sources.landing import read_extract, read_landed
from pressbox.sources.scratch import materialize
from pressbox.sources.tables import UNPARTITIONED, Lake

PERSON_MATCH_KEY = ("birth_date", "name")


def build_id_crosswalk(links: DataFrame) -> DataFrame:
    """Map every source id to its identity cluster, which is labelled with the cluster's smallest id.

    A cluster with ``roster_ids`` greater than one merges different players, which indicates an incorrect link.
    """
    endpoints = [
        struct(
            col(f"{prefix}_source").alias("source"),
            col(f"{prefix}_id").alias("source_id"),
        )
        for prefix in ("from", "to")
    ]
    ids = drop_nulls(
        links.select(inline(array(*endpoints))), "source", "source_id"
    ).distinct()
    edges = links.select(
        _encode_node_id("from_source", "from_id").alias("left"),
        _encode_node_id("to_source", "to_id").alias("right"),
    )
    labelled = join_lookup(
        ids.withColumn("node", _encode_node_id("source", "source_id")),
        connected_components(edges),
        ["node"],
    )
    members = materialize(
        labelled.select(
            "source", "source_id", coalesce("component", "node").alias("identity")
        )
    )

    min_member = F.min(struct("source", "source_id"))
    clusters = members.groupBy("identity").agg(
        min_member["source"].alias("cluster_source"),
        min_member["source_id"].alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if(col("source") == "gsis").alias("roster_ids"),
    )
    return join_lookup(members, clusters, ["identity"]).drop("identity")


def _encode_node_id(source_column: str, id_column: str) -> Column:
    """Encode a source and id as one string, or null if either is null.

    The length prefix distinguishes ("a", "bc") from ("ab", "c").
    """
    return concat(
        length(source_column).cast("string"), lit(":"), source_column, id_column
    )


def match_prospects(combine_results: DataFrame, rosters: DataFrame) -> DataFrame:
    """Match each prospect to the roster player with the same birth date and the closest name, within two edits.

    Matching runs on distinct spellings, so same-name players and duplicate rows do not cause join fan-out.
    """
    prospects = deduplicate_latest(
        drop_nulls(combine_results, "scout_id"), ["scout_id"]
    )
    prospects = prospects.select(
        "scout_id", "birth_date", lower(trim("player_name")).alias("name")
    )
    players = drop_nulls(rosters, "gsis_id", "birth_date", "full_name")
    roster_names = materialize(
        _collapse_same_name_players(
            players.withColumn("name", lower(trim("full_name")))
        )
    )

    name_matches = find_fuzzy_matches(prospects, roster_names, *PERSON_MATCH_KEY)
    matches = name_matches.join(
        roster_names.withColumnRenamed("name", "match"), ["birth_date", "match"]
    )
    # Count a player only once, even if several of their spellings match.
    candidates = matches.groupBy(*PERSON_MATCH_KEY, "gsis_id", "players").agg(
        F.min("edits").alias("edits")
    )
    closest = F.min(struct("edits", "gsis_id"))
    best_matches = candidates.groupBy(*PERSON_MATCH_KEY).agg(
        closest["gsis_id"].alias("player_id"),
        closest["edits"].alias("edits"),
        F.sum("players").alias("candidates"),
    )
    return (
        join_lookup(prospects, best_matches, PERSON_MATCH_KEY)
        .drop(*PERSON_MATCH_KEY)
        .fillna(0, ["candidates"])
    )


def _collapse_same_name_players(players: DataFrame) -> DataFrame:
    """Collapse players with the same birth date and name into one row with their lowest id and a ``players`` count.

    A player with multiple spellings instead keeps one row per spelling, since several may match the same prospect.
    """
    player_key = ("gsis_id", "birth_date")
    spellings = players.groupBy(*player_key).agg(
        F.min("name").alias("name"), (F.min("name") == F.max("name")).alias("one_way")
    )
    by_name = spellings.where("one_way").groupBy(*PERSON_MATCH_KEY)
    collapsed = by_name.agg(
        F.min("gsis_id").alias("gsis_id"), count("*").alias("players")
    )
    name_variants = join_lookup(
        players.select("gsis_id", *PERSON_MATCH_KEY),
        spellings.where("NOT one_way").select(*player_key),
        player_key,
        "semi",
    )
    return collapsed.unionByName(name_variants.distinct().withColumn("players", lit(1)))


def player_identity_clusters(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Publish and return the crosswalk from each source's player ids to identity clusters."""
    crosswalk = build_id_crosswalk(read_extract(spark, landing, "player_id_links"))
    return (
        Lake.at(spark, lake_root)
        .table("silver", "player_id_crosswalk", UNPARTITIONED)
        .publish(crosswalk)
    )


def prospect_roster_match(spark: SparkSession, landing: str) -> DataFrame:
    """Return the best-matching roster id and the number of candidate players for each combine prospect."""
    return match_prospects(
        read_landed(spark, landing, "combine_results"),
        read_landed(spark, landing, "rosters"),
    )
