"""Test that the operators match naive implementations and that their plans stay balanced under key skew."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    nullif,
    rank,
    row_number,
    when,
)

from pressbox.operators.components import connected_components
from pressbox.operators.dedup import deduplicate_latest
from pressbox.operators.fuzzy import find_fuzzy_matches
from pressbox.operators.gates import gate_report, max_null_rate, min_rows, no_nulls
from pressbox.operators.joins import join_lookup
from pressbox.operators.windows import SLICE_COLUMN, SlicedWindow, with_salted_ranks
from pressbox.runtime import session_settings
from pressbox.sources.landing import read_landed
from tests.brute_force import clusters, edit_distance
from tests.support import (
    assert_tables_equal,
    executed_plan,
    shuffle_row_counts,
    to_sorted_tuples,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Scale down Spark's thresholds so that a small table is treated as skewed and too large to broadcast.
TINY_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which about a third of the rows share the hot key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 101) AS key"
    )


def test_dedup_drops_duplicates_before_shuffle(spark):
    plan = executed_plan(
        deduplicate_latest(
            make_skewed_df(spark, 1000).withColumnRenamed("id", "record_id"), ["key"]
        )
    )
    assert (
        "Partial" in plan.split("Exchange")[1] and plan.count("WindowGroupLimit") == 2
    )


def test_dedup_without_record_ids_is_independent_of_partitioning(spark):
    df = make_skewed_df(spark, 500).withColumn("un.orderable", create_map("id", "key"))
    single_partition_ids, multi_partition_ids = (
        to_sorted_tuples(deduplicate_latest(df.repartition(n), ["key"]).select("id"))
        for n in (1, 7)
    )
    assert (
        single_partition_ids == multi_partition_ids and len(single_partition_ids) == 101
    )


def test_quality_checks_share_one_column_pruned_scan(spark, landings):
    pbp = read_landed(spark, landings["sf0.001"], "pbp")
    plan = executed_plan(
        gate_report(
            pbp, [no_nulls("game_id"), min_rows(1), max_null_rate(pbp, "posteam", 0.1)]
        )
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<game_id:string,season:bigint,posteam:string>" in plan


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_lookup_join_splits_skewed_partition(spark, how):
    df = make_skewed_df(spark, 100_000).withColumn("key", nullif("key", lit(5)))
    lookup_df = (
        df.where("key IS NULL OR key < 50")
        .groupBy("key")
        .agg(F.max("id").alias("highest"))
    )
    with session_settings(spark, TINY_CLUSTER_SETTINGS):
        joined_df = join_lookup(df, lookup_df, ["key"], how)
        assert "skew=true" in executed_plan(joined_df)
    assert_tables_equal(
        joined_df, df.join(lookup_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.parametrize("by", [None, "id div 50", "id", "0"])
def test_sliced_windows_match_native_windows(spark, by):
    df = make_skewed_df(spark, 900).selectExpr(
        "id", "nullif(key, 1) AS key", "nullif(hash(id) % 4, 0) AS value"
    )
    value = col("value")
    amount = coalesce("value", lit(0))
    window = Window.partitionBy("key").orderBy(desc("id"))
    sliced_window = SlicedWindow(["key"], [desc("id")])
    expected_df = df.withColumns(
        {
            "lag": lag(value).over(window),
            "lead": lead(value).over(window),
            "sum": F.sum(amount).over(window),
        }
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        actual_df = sliced_window.lead(
            sliced_window.lag(sliced_window.cut(df, by and expr(by)), value, "lag"),
            value,
            "lead",
        )
        assert_tables_equal(
            sliced_window.running_sum(actual_df, amount, "sum").drop(SLICE_COLUMN),
            expected_df,
        )


@pytest.mark.parametrize("by", ["id div 50", "id", "0"])
def test_last_known_value_propagates_across_all_null_slices(spark, by):
    df = make_skewed_df(spark, 900).selectExpr(
        "*", "if(id % 200 < 20, id, NULL) AS rare", "nullif(id % 4, 0) AS often"
    )
    window = Window.partitionBy("key").orderBy("id")
    sliced_window = SlicedWindow(["key"], ["id"])
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    values = {f"last_{name}": col(name) for name in ("rare", "often")}
    expected_cols = {
        name: when(value.isNotNull(), last(value, True).over(preceding_window))
        for name, value in values.items()
    }
    assert_tables_equal(
        sliced_window.last_known(sliced_window.cut(df, expr(by)), values).drop(
            SLICE_COLUMN
        ),
        df.withColumns(expected_cols),
    )


@pytest.mark.parametrize("function", ["lag", "running_sum", "ranks"])
def test_window_needs_only_one_full_shuffle(spark, function):
    df = spark.range(30_000, numPartitions=3).selectExpr("id", "id % 3 AS key")
    sliced_window = SlicedWindow(["key"], ["id"])
    if function == "ranks":
        result_df = with_salted_ranks(
            df.withColumn("score", col("id") % 7), ["key"], "score", "id"
        )
    else:
        result_df = getattr(sliced_window, function)(
            sliced_window.cut(df, expr("id div 3000")), col("id"), "result"
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        *other_shuffles, largest_shuffle = sorted(shuffle_row_counts(result_df))
    assert largest_shuffle == 30_000 and sum(other_shuffles) < 200


def test_hot_key_is_split_into_multiple_slices(spark):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        slice_counts_df = (
            SlicedWindow(["key"], ["id"])
            .cut(make_skewed_df(spark, 9000))
            .groupBy("key", SLICE_COLUMN)
            .count()
        )
        assert slice_counts_df.agg(F.max("count")).first()[0] < 1500


@pytest.mark.parametrize("group_rows", [0, 1000, 100_000])
def test_salted_ranks_match_native_rank_and_row_number(spark, group_rows):
    df = make_skewed_df(spark, 60_000).selectExpr(
        "id - 30000 AS id", "key", "pmod(hash(id), 3) AS score"
    )
    ranked_df = with_salted_ranks(df, ["key"], "score", "id", group_rows)
    by_score, by_place = (
        Window.partitionBy("key").orderBy(desc("score"), *tiebreakers)
        for tiebreakers in ([], ["place"])
    )
    expected_cols = {
        "rank": rank().over(by_score).cast("bigint"),
        "place": row_number().over(by_place).cast("bigint"),
    }
    assert_tables_equal(ranked_df, ranked_df.withColumns(expected_cols))
    assert_tables_equal(ranked_df.select(df.columns), df)
    first_per_rank_df = ranked_df.where("place = rank").select("key", "score", "id")
    assert_tables_equal(
        first_per_rank_df, df.groupBy("key", "score").agg(F.max("id").alias("id"))
    )


@pytest.mark.parametrize("partitions", [1, 8])
def test_connected_components_on_chain_star_and_random_edges(spark, partitions):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(200)] + [
        (f"leaf{n}", "hub") for n in range(200)
    ]
    edges += [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(150)]
    edges += [(right, left) for left, right in edges[:50]] + [
        ("", "hub"),
        ("alone", "alone"),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (None, "hub")], "left string, right string"
    )

    nodes_by_component = {}
    for node, component in to_sorted_tuples(
        connected_components(edges_df.repartition(partitions))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == clusters(
        (left, right) for left, right in edges if left != right
    )


def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(5)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *"abé𝒳"]) + text[pos + rng.randrange(2) :]
            )
        return text

    candidates = {
        "".join(rng.choices("abé𝒳 ", k=rng.randrange(22))) for _ in range(120)
    }
    probes = {apply_random_edits(text) for text in sorted(candidates) for _ in range(6)}
    dfs = (
        spark.createDataFrame(
            list(product(blocks, [*texts, None])), "block int, text string"
        )
        for blocks, texts in (([1, 2, None], probes), ([1, 3, None], candidates))
    )
    distances = (
        (probe, match, edit_distance(probe, match))
        for probe, match in product(probes, candidates)
    )
    expected = sorted(
        (1, probe, match, distance)
        for probe, match, distance in distances
        if distance <= 2 and probe and match
    )
    assert to_sorted_tuples(find_fuzzy_matches(*dfs, "block", "text")) == expected
