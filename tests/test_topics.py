"""Test that a publishing task's buffer stays bounded regardless of input size."""

from tarnhouse.plans.flights.messaging import publish_flights
from tarnhouse.sources.datasets import stream_dataset
from tarnhouse.streaming import topics
from tests.building import write_parquet_file
from tests.comparing import assert_same_rows


def test_topic_files_roll_over_without_losing_messages(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "MESSAGES_PER_FILE", 20, raising=False)
    write_parquet_file(
        tmp_path / "flights.parquet", "only", "number int", zip(range(150))
    )
    messages_df = publish_flights(
        lake, stream_dataset(spark, str(tmp_path), "flights"), partitions=3
    )
    messages_per_file = [
        count
        for _, count in messages_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sorted(messages_per_file) == [10] * 3 + [20] * 6
    assert_same_rows(
        messages_df.select("body"),
        [(f'{{"number":{number}}}',) for number in range(150)],
    )
