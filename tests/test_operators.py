"""Tests for generic operators against brute-force versions, on synthetic rows with nulls, duplicates and a hot key."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, spark_partition_id

from loanlake.operators import joins
from loanlake.operators.columns import map_text_columns
from loanlake.operators.components import connected_components
from loanlake.operators.dedup import first_row_per_key, latest_row_per_key
from loanlake.operators.running import with_running_totals
from tests.rows import bag, collect_sorted, get_executed_plan, table


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture
def skewed(spark, chance):
    keys = [
        chance.choice(["hot", "hot", None, f"k{chance.randrange(30)}"])
        for _ in range(600)
    ]
    return table(spark, "id int, key string", enumerate(keys))


@pytest.fixture
def lookup(spark):
    return table(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)],
    )


@pytest.fixture
def nothing_broadcast(monkeypatch, configure):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_map_text_columns_handles_special_characters_and_preserves_column_order(spark):
    df = table(
        spark, "`a.b` string, kept int, `x``y` int", [("p", 1, 2), (None, 3, None)]
    )
    mapped_df = map_text_columns(df, ["x`y", "a.b"], lambda col: concat(col, lit("!")))
    assert mapped_df.columns == df.columns
    assert collect_sorted(mapped_df) == [("p!", 1, "2!"), (None, 3, None)]


def test_first_row_per_key_orders_by_value_with_nulls_last(spark, chance):
    choices = ["k1", "k2", None], [-1.5, 2.0, None], ["B", "a", "é", None], [1, 2, None]
    rows = chance.choices(list(itertools.product(*choices)), k=25)
    expected = {}
    for row in sorted(rows, key=lambda row: [(value is None, value) for value in row]):
        expected.setdefault(row[0], row)

    df = table(spark, "key string, x double, y string, z int", rows).repartition(5)
    assert collect_sorted(first_row_per_key(df, ["key"])) == list(expected.values())
    assert collect_sorted(first_row_per_key(df, ["key"], keep=["y"])) == [
        (key, y) for key, _, y, _ in expected.values()
    ]
    assert collect_sorted(first_row_per_key(df, ["key"], keep=[])) == [
        (key,) for key in expected
    ]


def test_first_row_per_key_applies_preferred_ordering_first(spark):
    df = table(
        spark,
        "key int, name string, size int",
        [(1, "a", None), (1, "b", 1), (1, "d", 5), (1, "c", 5)],
    )
    assert collect_sorted(first_row_per_key(df, ["key"], prefer=["-size"])) == [
        (1, "c", 5)
    ]


def test_first_row_per_key_partially_aggregates_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(first_row_per_key(skewed, ["key"])).split(
        "Exchange"
    )[1]
    assert "partial_min" in pre_shuffle_plan


def test_latest_row_per_key_preserves_entire_row(spark):
    df = table(
        spark,
        "key int, value string, day int, id int",
        [(1, "old", 1, 9), (1, "tie", 2, 1), (1, None, 2, 2)],
    )
    assert collect_sorted(latest_row_per_key(df, ["key"], ["day", "id"])) == [
        (1, None, 2, 2)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how, nothing_broadcast):
    salted_df = joins.salted_join(
        skewed, lookup, ["key"], F.col("id"), how, rows_per_piece=10
    )
    assert bag(salted_df) == bag(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    skewed, lookup, configure, nothing_broadcast
):
    configure("spark.sql.adaptive.enabled", "false")
    salted_df = joins.salted_join(
        skewed, lookup, ["key"], F.col("id"), "semi", rows_per_piece=10
    )
    rows_per_partition = bag(salted_df.withColumn("task", spark_partition_id()), "task")
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="copies"):
        joins.salted_join(skewed, lookup, ["key"], F.col("id"), "full")


def test_lookup_join_broadcasts_only_within_size_threshold(skewed, lookup, monkeypatch):
    broadcast_df = joins.lookup_join(skewed, lookup, ["key"], F.col("id"))
    monkeypatch.setattr(
        joins, "MAX_BROADCAST_BYTES", joins.estimate_table_bytes(lookup) - 1
    )
    salted_df = joins.lookup_join(skewed, lookup, ["key"], F.col("id"))
    assert "_piece" not in get_executed_plan(
        broadcast_df
    ) and "_piece" in get_executed_plan(salted_df)
    assert bag(broadcast_df) == bag(salted_df)


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_filter_by_keys_uses_null_safe_equality(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = table(
        spark,
        "value int, id string, day int",
        [(1, None, 1), (2, None, 2), (3, "a", 1), (3, "a", 1)],
    )
    keys_df = table(spark, "id string, day int", [(None, 1), ("a", 1), ("b", 1)])
    assert collect_sorted(joins.filter_by_keys(df, keys_df, "semi")) == [
        (1, None, 1),
        (3, "a", 1),
        (3, "a", 1),
    ]
    assert collect_sorted(joins.filter_by_keys(df, keys_df, "anti")) == [(2, None, 2)]


def test_as_of_join_returns_entire_latest_row_from_each_history(spark, chance):
    keys = ["hot"] * 4 + ["a", "b", "unseen", None]
    days = [*range(8), None]
    events = [(i, chance.choice(keys), chance.choice(days)) for i in range(300)]
    histories = {
        name: {
            (key, day): chance.choice([day, None])
            for key in ("hot", "a", "b", None)
            for day in snapshot_days
        }
        for name, snapshot_days in {"first": (1, 3, 6), "second": (2, 3, None)}.items()
    }

    def get_latest_as_of(
        history: dict, key: str | None, as_of_day: int | None
    ) -> tuple:
        if None in (key, as_of_day):
            return None, None
        day = max(
            (
                day
                for history_key, day in history
                if history_key == key and day is not None and day <= as_of_day
            ),
            default=None,
        )
        return day, history.get((key, day))

    history_dfs = {
        f"{name}_day": table(
            spark,
            f"key string, {name}_day int, {name} int",
            [(*key_and_day, history[key_and_day]) for key_and_day in history],
        )
        for name, history in histories.items()
    }
    events_df = table(spark, "id int, key string, at int", events)
    joined_df = joins.as_of_join(
        events_df, history_dfs, "key", "at", F.col("id"), rows_per_piece=10
    )
    first_history, second_history = histories.values()
    assert collect_sorted(joined_df) == [
        (
            *event,
            *get_latest_as_of(first_history, *event[1:]),
            *get_latest_as_of(second_history, *event[1:]),
        )
        for event in events
    ]


def test_running_totals_accumulate_across_partitions(spark, chance, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    amounts = {
        "hot": [chance.randrange(9) for _ in range(300)],
        "small": [4, 5],
        "single": [7],
    }
    expected = [
        (group, position or None, amount, sum(values[:position]), sum(values))
        for group, values in amounts.items()
        for position, amount in enumerate(values)
    ]
    rows = [row[:3] for row in chance.sample(expected, len(expected))]
    totals_df = with_running_totals(
        table(spark, "kind string, place int, n int", rows), ["kind"], ["place"], ["n"]
    )
    assert bag(totals_df) == Counter(expected)


def compute_reference_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    components: set[frozenset[int]] = set()
    for edge in (edge for edge in edges if edge[0] != edge[1]):
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = (components - overlapping) | {frozenset(edge).union(*overlapping)}
    return components


def compute_spark_components(
    spark, edges: list[tuple[int, int]]
) -> set[frozenset[int]]:
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        table(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert all(
        len(nodes) == len(set(nodes)) and component in nodes
        for component, nodes in nodes_by_component.items()
    )
    return set(map(frozenset, nodes_by_component.values()))


def test_connected_components_of_chains_stars_self_loops_and_random_edges(
    spark, chance
):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (chance.randrange(2000, 2200), chance.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*chain, *star, *random_edges, (5000, 5000), (1, 0), (1, 0)]
    assert compute_spark_components(spark, edges) == compute_reference_components(edges)


def test_connected_components_size_estimate_stays_bounded_on_long_chain(spark):
    components_df = connected_components(
        spark.range(5_000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    )
    assert list(bag(components_df, "component").values()) == [5_001]
    estimated_bytes = (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert len(str(estimated_bytes)) < 1_000


def test_connected_components_works_with_broadcast_disabled(spark, nothing_broadcast):
    edges = [(node, node + 1) for node in range(12) if node != 8]
    assert compute_spark_components(spark, edges) == compute_reference_components(edges)


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert compute_spark_components(spark, [(1, 1)]) == set()
