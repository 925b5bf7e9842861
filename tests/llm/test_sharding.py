import zlib

from pitwall.llm.sharding import shard_rows


def test_shards_are_equal_and_slots_gapless(spark):
    texts = [None, "", "é", "same", "same"]
    rows = [(i, texts[i % 5], i) for i in range(1003)] + [(3, "same", 0)] * 40
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shard_rows(df, 16).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        if r.doc_id != 3:
            text = texts[r.doc_id % 5]
            assert r.size == len((text or "").encode()) + 1
            assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1


def test_most_rows_stay_when_rows_are_added(spark):
    df = spark.range(20000).selectExpr("id AS doc_id", "'x' AS text")
    before = {r.doc_id: r.shard for r in shard_rows(df.filter("doc_id < 19800"), 8).collect()}
    after = {r.doc_id: r.shard for r in shard_rows(df, 8).collect()}
    assert sum(after[i] != s for i, s in before.items()) < 0.1 * len(before)


def test_empty_table_and_fewer_rows_than_shards(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id long, text string"), 16).collect() == []
    few = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b")], "doc_id long, text string")
    assert sorted(r.slot for r in shard_rows(few, 16).collect()) == [0, 0, 0]
