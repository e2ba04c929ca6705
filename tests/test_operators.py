"""Test the generic operators against brute-force results, including skewed keys and long chains."""

from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    last,
    lead,
    lit,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from muster.operators import near_duplicates
from muster.operators.components import connected_components, build_edges_by_key
from muster.operators.merge import equals_stored, keep_last, upsert, attach_stored_row
from muster.operators.ordering import (
    MAX_GROUP_ROWS_CONF,
    SkewAwareWindow,
    find_hot_keys,
    number_rows,
)
from muster.operators.seen_keys import (
    bitmap_cardinality,
    build_key_bitmaps,
    subtract_seen_keys,
)
from tests.support import assert_same_rows, make_dataframe, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has about half of the rows and a long run of null values."""
    rng = Random(3)
    data = [
        (
            rng.choice([0, rng.randrange(200)]),
            position,
            None if 100 < position < 450 else position % 7,
        )
        for position in range(600)
    ]
    data += [(0, None, 5), (1, None, None)]
    rng.shuffle(data)
    return make_dataframe(spark, "key bigint, place bigint, value bigint", data)


def test_upsert_overwrites_with_nulls_and_keeps_unmatched_rows(spark):
    target = make_dataframe(spark, "id bigint, value string", [(1, "kept"), (2, "old")])
    batch = make_dataframe(
        spark,
        "id bigint, value string, seq int",
        [(2, None, 9), (2, "a", 1), (3, "b", 2)],
    )
    merged = upsert(target, keep_last(batch, ["id"], "seq"), ["id"])
    assert_same_rows(rows(merged), [(1, "kept"), (2, None), (3, "b")])


def test_equals_stored_is_null_safe_and_false_for_missing_rows(spark):
    target = make_dataframe(spark, "id bigint, value string", [(1, None), (2, "a")])
    batch = make_dataframe(
        spark, "id bigint, value string", [(1, None), (2, None), (3, None)]
    )
    compared = attach_stored_row(batch, target, ["id"]).select(
        "id", equals_stored(["value"])
    )
    assert dict(rows(compared)) == {1: True, 2: False, 3: False}


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows_matches_builtin_row_number(skewed, keys):
    order = [desc("place"), asc("key")]
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(order))
    )
    assert_same_rows(rows(number_rows(skewed, "n", order, keys)), rows(expected))


@pytest.mark.usefixtures("tiny_tasks")
def test_skew_aware_window_matches_builtin_window(skewed):
    skew_window = SkewAwareWindow("key", "place", find_hot_keys(skewed, "key"))
    actual = skew_window.arrange(skewed)
    assert actual.filter("key = 0").select("_slice").distinct().count() > 4
    actual = skew_window.previous(actual, "previous", col("value"))
    actual = skew_window.following(actual, "following", col("place"))
    actual = skew_window.sum_before(actual, "sum", col("value"))

    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.withColumns(
        {
            "previous": last("value", ignorenulls=True).over(preceding),
            "following": lead("place").over(window),
            "sum": zeroifnull(F.sum("value").over(preceding)),
        }
    )
    assert_same_rows(rows(actual.select(expected.columns)), rows(expected))


def test_find_hot_keys_returns_only_skewed_keys(spark):
    keys = spark.range(450_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    )
    assert rows(find_hot_keys(keys, "key")) == [(0,)]
    assert find_hot_keys(keys.filter("key > 0"), "key") is None


def test_key_bitmaps_count_each_unseen_key_once(spark):
    seen_batches = [[-(2**63), -65, -1, 0, 63], [1, 62, 63, 200]]
    incoming_keys = [*range(-130, 130), 2**63 - 1, 2**63 - 1, 5, 5, 5]

    def to_bitmaps(keys):
        return build_key_bitmaps(
            make_dataframe(spark, "key bigint", [(key,) for key in keys]), "key"
        )

    unseen = subtract_seen_keys(
        to_bitmaps(incoming_keys),
        to_bitmaps(seen_batches[0]).union(to_bitmaps(seen_batches[1])),
    )
    assert rows(unseen.agg(F.sum(bitmap_cardinality()))) == [
        (len(set(incoming_keys).difference(*seen_batches)),)
    ]


def test_edges_by_key_form_star_graph_instead_of_clique(spark):
    edges = build_edges_by_key(
        spark.range(1000).withColumn("key", lit("same")), ["key"]
    )
    assert_same_rows(rows(edges), [(0, node) for node in range(1, 1000)])


@pytest.mark.parametrize("limit", [100_000, 40])
def test_connected_components_handles_long_chains_and_large_star(
    spark, settings, limit
):
    ids = Random(7).sample(range(-(10**12), 10**12), 3000)
    components = [ids[:1500], sorted(ids[1500:2000]), ids[2000:2998], ids[2998:]]
    edges = [
        *zip(components[0], components[0][1:]),
        *zip(components[1][1:], components[1]),
    ]
    edges += [(components[2][0], node) for node in components[2]] + [
        tuple(components[3])
    ] * 3
    with settings({MAX_GROUP_ROWS_CONF: str(limit)}):
        labels = connected_components(
            make_dataframe(spark, "a bigint, b bigint", edges)
        )
    actual = rows(labels.groupBy("component").agg(sort_array(collect_list("id"))))
    assert sorted(members for _, members in actual) == sorted(map(sorted, components))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_near_duplicates_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 4)
    texts = [
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in product("aé\U0001f600", repeat=size)
    ]
    texts += (
        ["aa"] * 30 + ["aé"] * 20 + ["z" * 300 + "a", "z" * 300 + "b", "b" + "z" * 300]
    )
    data = [(row_id, row_id % 5 // 4, text) for row_id, text in enumerate(texts)]
    expected = [
        (a, b, edit_distance(x, y))
        for (a, block, x), (b, other_block, y) in combinations(data, 2)
        if block == other_block and edit_distance(x, y) <= 1
    ]
    df = make_dataframe(spark, "id bigint, block int, text string", data)
    assert_same_rows(rows(near_duplicates.find_pairs_within_one_edit(df)), expected)


def test_join_size_is_linear_for_repeated_characters(spark):
    spellings = [
        (1, 0, "z" * 2000),
        (2, 0, "z" * 2001),
        (3, 0, "z" * 1000 + "y" + "z" * 999),
    ]
    left_keys, right_keys = near_duplicates._build_join_keys(
        make_dataframe(spark, "spelling int, block int, text string", spellings)
    )
    assert left_keys.join(right_keys, "rest").count() < 3 * 2000 + 10


def test_finds_edits_at_every_position_with_chunked_hashing(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PIECE_LENGTH", 3)
    text = "abb\n\N{GRINNING FACE}ccc\N{LATIN SMALL LETTER E WITH ACUTE}d"
    variants = {
        text[:position] + added + text[position + removed :]
        for position in range(len(text) + 1)
        for added in ("", "x")
        for removed in (0, 1)
    }
    data = [(row_id, 0, variant) for row_id, variant in enumerate(sorted(variants))]
    expected = [
        (a, b, 1)
        for a, _, x in data
        for b, _, y in data
        if a < b and edit_distance(x, y) == 1
    ]
    df = make_dataframe(spark, "id bigint, block int, text string", data)
    assert_same_rows(rows(near_duplicates.find_pairs_within_one_edit(df)), expected)


def test_very_long_texts_join_on_deletion_keys(spark):
    text = "".join(Random(3).choices("abcdefgh", k=100_000))
    spellings = [
        (1, 0, text),
        (2, 0, text[:51_200] + text[51_201:]),
        (3, 0, "xy" + text[2:]),
    ]
    left_keys, right_keys = near_duplicates._build_join_keys(
        make_dataframe(spark, "spelling int, block int, text string", spellings)
    )
    assert rows(
        left_keys.join(right_keys, "rest").filter("left != right").drop("rest")
    ) == [(1, 2)]
