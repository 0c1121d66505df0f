import pytest
from pyspark.sql.functions import spark_partition_id

from playstats.locations import Location
from playstats.schemas import MESSAGE, PLAY_TOPIC, SKIP_TOPIC
from playstats.sources import topics
from tests.support import make_timestamp, create_df, rows

OUTGOING_MESSAGE_SCHEMA = (
    "topic string, msg_key binary, msg_value binary, sequence bigint"
)


def test_messages_with_same_key_share_partition_and_preserve_order(spark, tmp_path):
    keys = [None, b"", *(b"user %d" % i for i in range(10))]
    records = [(keys[i % 12], b"%03d" % i, i) for i in range(60)]
    messages = [
        (topic, *record) for topic in (PLAY_TOPIC, SKIP_TOPIC) for record in records
    ]
    topic_store = topics.open_topics(spark, str(tmp_path))
    topic_store.publish(create_df(spark, OUTGOING_MESSAGE_SCHEMA, messages[::-1]))

    published_rows = rows(
        topic_store.read(PLAY_TOPIC),
        "msg_offset",
        "msg_key",
        "partition_id",
        "msg_value",
    )
    assert [value for *_, value in published_rows] == [b"%03d" % i for i in range(60)]
    key_partitions = {(key, partition) for _, key, partition, _ in published_rows}
    assert len(key_partitions) == len(keys) and {
        partition for _, partition in key_partitions
    } == {0, 1, 2}


def test_broker_options(spark):
    broker = topics.open_topics(spark, "kafka://one.invalid:9092,two.invalid:9092")
    assert broker.read_options(PLAY_TOPIC, topics.Intake()) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "play-events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
        "maxRecordsPerPartition": "250000",
    }
    assert "maxOffsetsPerTrigger" not in broker.read_options(
        PLAY_TOPIC, topics.Intake("earliest", None)
    )
    assert broker.write_options()["kafka.acks"] == "all"


def test_broker_url_options_are_passed_to_connector_and_override_defaults(spark):
    broker = topics.open_topics(
        spark, "kafka://one.invalid:9093?kafka.security.protocol=SSL&kafka.linger.ms=50"
    )
    assert (
        broker.read_options(PLAY_TOPIC, topics.Intake())["kafka.security.protocol"]
        == "SSL"
    )
    url_options = {
        "kafka.bootstrap.servers": "one.invalid:9093",
        "kafka.security.protocol": "SSL",
        "kafka.linger.ms": "50",
    }
    assert broker.write_options() == topics.PRODUCER_OPTIONS | url_options


def test_kafka_records_map_to_messages(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
    records_df = create_df(
        spark,
        kafka_schema,
        [(b"k", b"v", PLAY_TOPIC, 2, 7, make_timestamp("01:00:00"))],
    )
    messages_df = topics.from_kafka_records(
        records_df.withColumn(
            "timestamp", records_df["timestamp"].cast("timestamp_ltz")
        )
    )
    assert messages_df.dtypes == list(MESSAGE.items())
    assert rows(messages_df) == [
        (2, 7, b"k", b"v", make_timestamp("01:00:00"), PLAY_TOPIC)
    ]


def test_kafka_records_with_same_key_share_task_and_preserve_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = [None, b"one", b"two"]
    messages = [(PLAY_TOPIC, keys[i % 3], b"%03d" % i, i) for i in range(90)]
    records_df = topics.to_kafka_records(
        create_df(session, OUTGOING_MESSAGE_SCHEMA, messages[::-1])
    )
    assert records_df.columns == ["topic", "key", "value"]

    rows_with_task = records_df.withColumn("task", spark_partition_id()).collect()
    for key in keys[1:]:
        assert [row.value for row in rows_with_task if row.key == key] == [
            row[2] for row in messages if row[1] == key
        ]
    assert [
        len({row.task for row in rows_with_task if row.key == key}) for key in keys
    ] == [3, 1, 1]


def test_invalid_stream_settings_fail_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="newest"):
        topics.Intake("newest")
    with pytest.raises(FileNotFoundError):
        topics.FolderTopics(spark, str(tmp_path / "missing")).stream(
            PLAY_TOPIC, topics.Intake(), str(tmp_path)
        )


def test_retry_completes_partially_published_batch_without_duplicates(
    spark, tmp_path, monkeypatch
):
    topic_store = topics.open_topics(spark, str(tmp_path))
    original_move_to = Location.move_to
    messages_df = create_df(
        spark,
        OUTGOING_MESSAGE_SCHEMA,
        [(topic, b"key", b"value", 1) for topic in (PLAY_TOPIC, SKIP_TOPIC)],
    )

    def fail_on_skip_topic(source: Location, target: Location) -> None:
        if SKIP_TOPIC in target.path:
            raise OSError("power cut")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "move_to", fail_on_skip_topic)
        topic_store.publish(messages_df, "first")
    for _ in range(2):
        topic_store.publish(messages_df, "first")
    assert rows(topic_store.read(PLAY_TOPIC, SKIP_TOPIC), "topic", "msg_offset") == [
        (PLAY_TOPIC, 1),
        (SKIP_TOPIC, 1),
    ]
