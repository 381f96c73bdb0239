"""Tests comparing shared operators with brute-force results, using skewed keys and multiple tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    equal_null,
    lag,
    lead,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from coverledger.errors import InputError
from coverledger.operators import reshape, schema, windows
from coverledger.operators.attributes import attribute_votes
from coverledger.operators.dedup import dedup_keep_first, dedup_keep_latest
from coverledger.operators.graph import (
    connected_components,
    count_neighbours,
    pair_classes,
)
from coverledger.operators.joins import join_lookup
from tests.support.builders import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 40 + [None] * 15 + [f"k{number}" for number in range(30)]
    rows = [(n, rng.choice(keys), rng.choice([None, -2, 0, 1, 5])) for n in range(1200)]
    return make_df(spark, "id bigint, key string, value int", rows)


@pytest.mark.parametrize("group", [["key"], []])
def test_sliced_window_matches_native_window(skewed, group):
    order_by = [desc("value"), "id"]
    actual_df = windows.SlicedWindow(group, order_by).apply(
        skewed,
        number=windows.row_number(),
        so_far=windows.running_sum("value"),
        before=windows.previous("value"),
        after=windows.following("value"),
        size=windows.group_size(),
        in_all=windows.group_sum("value"),
    )
    window = Window.partitionBy(*group)
    ordered_functions = [row_number(), F.sum("value"), lag("value"), lead("value")]
    expected_df = skewed.select(
        "*",
        *(function.over(window.orderBy(*order_by)) for function in ordered_functions),
        *(function.over(window) for function in (count("*"), F.sum("value"))),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_sliced_window_splits_hot_key_across_tasks(spark, skewed):
    numbered_df = windows.SlicedWindow(["key"], ["id"]).apply(
        skewed, number=windows.row_number()
    )
    rows_per_task = [
        spark.read.parquet(path).count() for path in numbered_df.inputFiles()
    ]
    assert sum(rows_per_task) == 1200 and max(rows_per_task) < 1200 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_null_safe_join(spark, skewed, how):
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        (None, "c"),
        ("k1", "d"),
        ("unused", "e"),
    ]
    lookup_df = make_df(spark, "key string, note string", lookup_rows)
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(renamed_df, equal_null("key", "other"), how).drop("other")
    assert collect_sorted(
        join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted(expected_df)


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    joined_df = join_lookup(
        skewed, make_df(spark, "key string, note string", [("hot", "a")]), ["key"]
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, set_conf, capsys):
    lookup_df = make_df(
        spark, "key string, note string", [(str(n), "x") for n in range(100)]
    )
    for threshold, is_broadcast in (("1MB", True), ("100", False)):
        set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
        join_lookup(skewed, lookup_df, ["key"]).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_dedup_keeps_one_intact_row_per_key(spark):
    rows = [("a", 2, None), ("a", 1, "x"), (None, None, "y"), (None, 1, "z")]
    versions_df = make_df(spark, "key string, at int, note string", rows)
    assert collect_sorted(dedup_keep_first(versions_df, ["key"], ["at"])) == [
        rows[2],
        rows[1],
    ]
    assert collect_sorted(dedup_keep_latest(versions_df, ["key"], ["at"])) == [
        rows[3],
        rows[0],
    ]


def test_attribute_votes_picks_mode_and_breaks_ties_by_smallest_value(spark):
    rows = [
        ("1", "b", None),
        ("1", "b", None),
        ("1", "a", None),
        ("2", "z", ""),
        ("2", "Z", None),
    ]
    votes_df = attribute_votes(
        make_df(spark, "key string, x string, y string", rows), "key", ["x", "y"]
    )
    assert collect_sorted(votes_df) == [
        ("1", 3, "b", 2, "Unknown", 0),
        ("2", 2, "Z", 2, "", 1),
    ]


def test_connected_components_handles_long_chain_hub_and_isolated_node(spark):
    chain_edges = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(120)]
    hub_edges = [("hub", f"s{n}") for n in range(60)] * 2
    edges_df = make_df(
        spark, "a string, b string", [*chain_edges, *hub_edges, ("alone", "alone")]
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["alone"],
        sorted(set().union(*chain_edges)),
        sorted(set().union(*hub_edges)),
    ]


@pytest.mark.parametrize("limits", [(0, 50), (3, 2), (1000, 0), (0, 50, 2)])
def test_neighbour_counts_are_exact_for_any_hub_threshold(spark, limits):
    rng = random.Random(1)
    members = [f"m{number}" for number in range(80)]
    sizes = [40, 30, 30, 12, 5, *[3, 2, 1] * 15]
    groups = {f"g{i}": rng.sample(members, size) for i, size in enumerate(sizes)}
    adjacency = defaultdict(set)
    for group_members in groups.values():
        for member in group_members:
            adjacency[member].update(group_members)
    memberships = [(group, member) for group in groups for member in groups[group]]
    counts_df = count_neighbours(
        make_df(spark, "group string, member string", memberships), *limits
    )
    assert dict(counts_df.collect()) == {
        member: len(nodes) - 1 for member, nodes in adjacency.items()
    }


def test_hub_pairs_are_distributed_across_partitions(spark):
    classes_df = spark.range(200).selectExpr(
        "'hub' AS hub", "array(id) AS larger", "1 AS members"
    )
    pair_counts = (
        pair_classes(classes_df, block_size=20)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in pair_counts) == 200**2
    assert max(row["count"] for row in pair_counts) < 200**2 / 2


def test_unpivot_preserves_nulls_and_duplicates_and_widens_to_decimal(spark):
    wide_df = make_df(
        spark,
        "rm string, n bigint, gp decimal(18,2)",
        [(None, 1, None), ("a", 2, 3)] * 2,
    )
    args = (["rm"], ["n", "gp"], "metric", "value")
    actual_df = reshape.unpivot_metrics(wide_df, *args)
    expected_df = wide_df.unpivot(*args)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted(
        actual_df
    ) == collect_sorted(expected_df)


def test_missing_month_is_zero_filled_and_flagged_as_decline(spark):
    sales_df = make_df(
        spark, "rm string, month string, n bigint", [("1", "a", 4), ("1", "c", 2)]
    )
    calendar = reshape.calendar_from_months(spark, "month", ["a", "b", "c"])
    filled_df = reshape.fill_months(sales_df, ["rm"], "month", calendar)
    assert collect_sorted(
        reshape.mom_decline(filled_df, ["rm"], ["n"]), "month", "n", "n_declined"
    ) == [
        ("a", 4, False),
        ("b", 0, True),
        ("c", 2, False),
    ]


def test_fill_months_handles_large_month_count(spark):
    calendar = reshape.distinct_months(spark.range(2401), "id")
    sales_df = make_df(
        spark, "rm string, id bigint, n bigint", [("1", 7, 4), ("1", 2000, 2)]
    )
    rows = collect_sorted(
        reshape.fill_months(sales_df, ["rm"], "id", calendar), "id", "month_no", "n"
    )
    assert rows == [
        (month, month + 1, {7: 4, 2000: 2}.get(month, 0)) for month in range(2401)
    ]


def test_require_columns_reports_all_missing_columns(skewed):
    with pytest.raises(InputError, match="ID, region$"):
        schema.require_columns(skewed, ["ID", "key", "region"])


def test_validate_content_rejects_empty_input_and_all_null_columns(skewed):
    assert schema.validate_content(skewed, ["key"]) == 1200
    with pytest.raises(InputError, match="no rows"):
        schema.validate_content(skewed.filter("id < 0"), ["key"])
    with pytest.raises(InputError, match="at all in: key$"):
        schema.validate_content(skewed.filter("key IS NULL"), ["id", "key"])


def test_headers_are_renamed_simultaneously_and_conformed_by_exact_name(spark):
    sheet_df = make_df(spark, "a string, b string, c string", [("1", "2", "3")]).toDF(
        "x", "y", "N.o"
    )
    renamed_df = schema.rename_headers(sheet_df, {"x": "y", "y": "Y"})
    assert renamed_df.columns == ["y", "Y", "N.o"]
    assert schema.unmapped_headers(sheet_df, {"x": "y"}) == ["y", "N.o"]
    target_schema = StructType.fromDDL(
        "y int, text string, amount decimal(18,2), day date"
    )
    assert schema.conform_schema(renamed_df, target_schema).collect() == [
        (1, "", 0, None)
    ]
