"""Test task sizing for date-partitioned writes."""

from lessontrail.plans.upkeep.repairs import mask_stored_phones
from lessontrail.session import session_settings
from lessontrail.sources.snapshot import Snapshot
from tests.support import list_data_files, make_event, create_events_df

# Treat every file as 32 MB and stop Spark from adding partitions just to use idle cores.
LARGE_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "32m",
    "spark.sql.files.minPartitionNum": "1",
}


def test_copy_and_mask_use_one_task_per_large_file(spark, tmp_path):
    events_df = create_events_df(
        spark, [make_event(event_time=second) for second in range(8)]
    )
    events_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "user_behavior.parquet")
    )
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with session_settings(spark, LARGE_FILES_CONF):
        table_path = Snapshot(spark, str(tmp_path)).copy_event_table()
        assert len(list_data_files(table_path)) == 8
        assert mask_stored_phones(spark, table_path).count() == 8
    assert len(list_data_files(table_path)) == 8
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )
