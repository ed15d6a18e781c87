"""Shuffled shards: nothing lost, even sizes, repeatable order, and stable placement."""

from collections import Counter

from eventide.llm.sharding import document_shards, slots, write_shards


def test_round_trip_and_order(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else "" if i % 50 == 1 else f"text {i} " * (i % 7), i % 3 == 0) for i in range(2000)]
    rows += [rows[5], rows[5], (None, "no id", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, extra boolean")
    first = slots(write_shards(df, f"{tmp_path}/a", 5, bucket_bytes=9000)).collect()
    again = slots(write_shards(df.repartition(7), f"{tmp_path}/b", 5, bucket_bytes=9000)).collect()
    assert Counter((r.doc_id, r.text, r.extra) for r in first) == Counter(rows)
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert len({(r.shard, r.bucket) for r in first}) > 5
    for shard in range(5):
        mine = sorted(r.slot for r in first if r.shard == shard)
        assert mine == list(range(len(mine))) and 300 < len(mine) < 500
        ids = [r.doc_id for r in sorted((r for r in first if r.shard == shard), key=lambda r: r.slot) if r.doc_id]
        assert ids != sorted(ids)


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert slots(write_shards(df, f"{tmp_path}/a", 3)).count() == 0


def test_one_shard_more_takes_rows_only_into_itself(spark, data_root):
    got = document_shards(spark, f"{data_root}/sf0.01").collect()
    moved = [r for r in got if r.grown_shard != r.shard]
    assert len(got) == 1000 and moved and all(r.grown_shard == 40 for r in moved)
