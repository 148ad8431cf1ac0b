"""Topic and table sources: publishing, starting offsets, appends by batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedline import layouts as L
from feedline.sources.tables import ParquetTable
from feedline.sources.topic import FileTopic, KafkaTopic


def _values(spark, texts):
    return spark.createDataFrame([(None, t.encode()) for t in texts], "key binary, value binary")


def test_publish_assigns_increasing_offsets_per_partition(spark, scratch_dir):
    topic = FileTopic(path=f"{scratch_dir}/topic", name="t", partitions=3)
    topic.publish(_values(spark, [f"m{i}" for i in range(50)]).repartition(5))
    first = topic.read_batch(spark)
    assert first.count() == 50
    assert first.select("topic").distinct().collect()[0][0] == "t"
    assert first.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    top = first.agg(F.max("offset")).first()[0]
    topic.publish(_values(spark, ["later"]))
    later = topic.read_batch(spark).filter(F.col("value") == F.lit(b"later")).first()
    assert later.offset > top and 0 <= later.partition < 3


def test_publish_keeps_identical_lines_separate(spark, scratch_dir):
    topic = FileTopic(path=f"{scratch_dir}/topic")
    topic.publish(_values(spark, ["same", "same", "same"]))
    assert topic.read_batch(spark).filter(F.col("value") == F.lit(b"same")).count() == 3


def test_latest_starting_offsets_skip_existing_messages(spark, scratch_dir):
    topic = FileTopic(path=f"{scratch_dir}/topic")
    topic.publish(_values(spark, ["old1", "old2"]))
    stream = topic.read_stream(spark, "latest")
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{scratch_dir}/ck")
        .trigger(availableNow=True)
        .start(f"{scratch_dir}/out")
    )
    query.awaitTermination()
    assert spark.read.schema(L.TOPIC_SCHEMA).parquet(f"{scratch_dir}/out").count() == 0


def test_kafka_offsets_json():
    assert KafkaTopic._offsets_json("t", "earliest") == "earliest"
    assert KafkaTopic._offsets_json("t", {1: 5, 0: -2}) == '{"t": {"0": -2, "1": 5}}'


def test_parquet_table_stores_each_batch_once_and_loads_add(spark, scratch_dir):
    table = ParquetTable(f"{scratch_dir}/guests", L.GUEST_SCHEMA)
    rows = spark.createDataFrame([(1, "Ada"), (2, "O'Neil")], L.GUEST_SCHEMA)
    table.append(rows, "stream-0")
    table.append(rows, "stream-0")
    assert table.read(spark).count() == 2
    table.append(rows)
    table.append(rows)
    assert table.read(spark).count() == 6
    assert table.read(spark).filter(F.col("name") == "O'Neil").count() == 3


def test_jdbc_read_options_split_on_bounds():
    from feedline.sources.tables import JdbcTable

    t = JdbcTable("jdbc:example://db/x", "dataset", {"user": "u"}, partition_column="numero_siren")
    assert t.bounds_query() == "(SELECT MIN(numero_siren) AS lo, MAX(numero_siren) AS hi FROM dataset) bounds"
    plain = t.read_options()
    assert plain["dbtable"] == "dataset" and plain["user"] == "u" and "partitionColumn" not in plain
    split = t.read_options(1, 999, tasks=16)
    assert (split["partitionColumn"], split["lowerBound"], split["upperBound"], split["numPartitions"]) == (
        "numero_siren",
        "1",
        "999",
        "16",
    )


def test_compaction_keeps_rows_and_batches_with_fewer_files(spark, scratch_dir):
    import glob

    from oracle import as_multiset

    table = ParquetTable(f"{scratch_dir}/guests", L.GUEST_SCHEMA)
    for b in range(3):
        rows = spark.createDataFrame([(i, f"n{i % 7}") for i in range(b * 100, b * 100 + 100)], L.GUEST_SCHEMA)
        table.append(rows.repartition(8), f"stream-{b}")
    table.append(spark.createDataFrame([(None, None)], L.GUEST_SCHEMA), "stream-3")
    before = glob.glob(f"{scratch_dir}/guests/ingest_batch=*/*/*.parquet")
    compacted = table.compact(spark, f"{scratch_dir}/guests-compacted", rows_per_file=60)
    after = glob.glob(f"{scratch_dir}/guests-compacted/ingest_batch=*/*/*.parquet")
    assert as_multiset(compacted.read(spark).collect()) == as_multiset(table.read(spark).collect())
    assert len(after) < len(before)
    assert all(compacted.has_batch(spark, f"stream-{b}") for b in range(4))


def test_half_a_batch_is_never_read_and_the_next_try_counts(spark, scratch_dir):
    table = ParquetTable(f"{scratch_dir}/guests", L.GUEST_SCHEMA)
    rows = spark.createDataFrame([(1, "Ada"), (2, "Bo")], L.GUEST_SCHEMA)
    table.append(rows, "stream-0")
    # Rows of a write that was cut short: files, but no marker.
    rows.write.parquet(table._folder("stream-1", "cut-short"))
    assert table.read(spark).count() == 2 and not table.has_batch(spark, "stream-1")
    table.append(rows, "stream-1")
    assert table.read(spark).count() == 4
