"""Run the streaming jobs to completion by replaying a snapshot folder's recorded traffic.

``batch_messages`` sets the approximate number of messages or lines processed between restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessontrail.plans.defaults import LAST_UPLOAD_DAY
from lessontrail.sources.results import FLAGGED_USERS, OFFSET_LEDGER, ORDER_COUNTS
from lessontrail.sources.snapshot import Snapshot
from lessontrail.sources.tables import read_partitioned_table_or_empty
from lessontrail.streaming import (
    health,
    ledger,
    loading,
    order_counts,
    order_pages,
    timelines,
)
