from collections import defaultdict

from sluice.llm.sharding import shard_by_size, write_shards

SCHEMA = "id bigint, size bigint, slot string"


def shards_of(df):
    found = defaultdict(list)
    for r in df.collect():
        found[r.shard].append(r)
    for rows in found.values():
        rows.sort(key=lambda r: r.slot)
        assert [r.slot for r in rows] == list(range(len(rows)))
    return found


def test_sizes_are_near_equal_and_order_is_kept(spark):
    rows = [(i, (i * 7919) % 1000 + 1, "x") for i in range(3000)]
    found = shards_of(shard_by_size(spark.createDataFrame(rows, SCHEMA).repartition(9), 7, "size", ["id"]))
    assert sorted(found) == list(range(7))
    target = sum(r[1] for r in rows) / 7
    assert all(abs(sum(r.size for r in shard) - target) <= 1000 for shard in found.values())
    assert [r.id for s in range(7) for r in found[s]] == list(range(3000))


def test_odd_rows(spark):
    rows = [(None, None, None), (1, 5, "a"), (1, 5, "a"), (2, 0, "b")]
    found = shards_of(shard_by_size(spark.createDataFrame(rows, SCHEMA), 3, "size", ["id"]))
    assert sum(map(len, found.values())) == 4
    zero = shards_of(shard_by_size(spark.createDataFrame([(1, 0, "a"), (2, None, "a")], SCHEMA), 3, "size", ["id"]))
    assert list(zero) == [0]
    assert shard_by_size(spark.createDataFrame([], SCHEMA), 3, "size", ["id"]).count() == 0


def test_one_row_larger_than_a_shard(spark):
    rows = [(0, 10_000, "a")] + [(i, 1, "a") for i in range(1, 100)]
    assert sum(map(len, shards_of(shard_by_size(spark.createDataFrame(rows, SCHEMA), 4, "size", ["id"])).values())) == 100


def test_written_shards_read_back(spark, tmp):
    rows = [(i, 10, "x") for i in range(100)]
    write_shards(shard_by_size(spark.createDataFrame(rows, SCHEMA), 4, "size", ["id"]), f"{tmp}/out")
    back = spark.read.parquet(f"{tmp}/out")
    assert back.count() == 100 and {r.shard for r in back.select("shard").distinct().collect()} == {0, 1, 2, 3}
