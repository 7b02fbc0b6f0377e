from itertools import combinations, product

from pyspark.sql import functions as F

from closebell.llm.tiles import blocks, build_self_join_tiles, build_join_tiles


def make_skewed_df(spark, start, end):
    """Build a skewed DataFrame where hot key 0 holds every item except multiples of 20."""
    key = F.when(F.col("id") % 20 == 0, 1).otherwise(0)
    return spark.range(start, end).select(key.alias("key"), F.col("id").alias("item"))


def same_key(pair):
    return (pair[0] % 20 == 0) == (pair[1] % 20 == 0)


def test_blocks_are_bounded_and_contain_each_row_once(spark, small_tasks):
    item_blocks = [
        row["items"]
        for row in blocks(make_skewed_df(spark, 0, 200), ["key"], 20).collect()
    ]
    assert sorted(item for items in item_blocks for item in items) == list(range(200))
    assert max(map(len, item_blocks)) <= 40


def test_self_join_tiles_are_bounded_and_cover_all_same_key_pairs(spark, small_tasks):
    tiles = build_self_join_tiles(make_skewed_df(spark, 0, 200), ["key"], 20).collect()
    pairs = {
        (min(pair), max(pair))
        for tile in tiles
        for pair in product(*tile)
        if pair[0] != pair[1]
    }
    assert pairs == set(filter(same_key, combinations(range(200), 2)))
    assert max(len(side) for tile in tiles for side in tile) <= 40


def test_join_tiles_cover_each_same_key_pair_exactly_once(spark, small_tasks):
    tiles = build_join_tiles(
        make_skewed_df(spark, 0, 70), make_skewed_df(spark, 50, 250), ["key"], 20
    ).collect()
    pairs = sorted(pair for tile in tiles for pair in product(*tile))
    assert pairs == list(filter(same_key, product(range(70), range(50, 250))))
    assert max(len(side) for tile in tiles for side in tile) <= 40
