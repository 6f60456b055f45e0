"""An archive that begins anywhere, stops halfway and goes on holds each message once."""

import os

from helpers import rows, topic_log
from epiboard.sources.logs import read_topic_stream
from epiboard.streaming.topic_archive import (_next_name, archive_writer, begin_at_end, read_archive, read_positions,
                                              start_topic_archive)


def land(spark, folder, values, partition=0, first_offset=0):
    """Let a segment of one topic partition arrive."""
    topic_log(spark, values, partition=partition, first_offset=first_offset).coalesce(1).write.mode(
        "append").parquet(folder)


def archive_once(spark, folder, archive, checkpoint):
    query = start_topic_archive(read_topic_stream(spark, folder, 1), archive, checkpoint, {"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


def archived(spark, archive):
    return rows(read_archive(spark, archive), "partition", "offset")


def test_goes_on_from_its_positions_without_a_checkpoint(spark, scratch):
    log, archive = f"{scratch}/log", f"{scratch}/archive"
    land(spark, log, ["{}", None, "{}"], first_offset=5)
    archive_once(spark, log, archive, f"{scratch}/first")
    land(spark, log, ["", "{}"], first_offset=8)
    land(spark, log, ["x"], partition=1)
    archive_once(spark, log, archive, f"{scratch}/second")  # which sees all segments again
    assert archived(spark, archive) == [(0, n) for n in range(5, 10)] + [(1, 0)]
    assert rows(read_positions(spark, archive), "partition", "offset") == [(0, 10), (1, 1)]
    assert {row.value for row in read_archive(spark, archive).collect()} == {"{}", None, "", "x"}


def test_latest_leaves_out_what_was_there_before(spark, scratch):
    log, archive = f"{scratch}/log", f"{scratch}/archive"
    land(spark, log, ["a", "b"])
    begin_at_end(spark.read.parquet(log), archive)
    land(spark, log, ["c"], first_offset=2)
    land(spark, log, ["d"], partition=1)
    begin_at_end(spark.read.parquet(log), archive)  # changes nothing any more
    archive_once(spark, log, archive, f"{scratch}/checkpoint")
    assert archived(spark, archive) == [(0, 2), (1, 0)]


def test_unrecorded_write_is_never_read(spark, scratch):
    archive, log = f"{scratch}/archive", topic_log(spark, ["a", "b"])
    assert archived(spark, archive) == []
    day = f"{archive}/messages/topic=city_data/day=20220401"
    log.drop("topic").write.parquet(f"{day}/write={_next_name(spark, archive)}")
    assert archived(spark, archive) == []
    for batch_id in (0, 0, 1):
        archive_writer(archive)(log, batch_id)
    assert archived(spark, archive) == [(0, 0), (0, 1)]
    assert os.listdir(f"{archive}/messages/topic=city_data") == ["day=20220401"]
