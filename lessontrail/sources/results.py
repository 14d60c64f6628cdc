"""Keyed result tables maintained by both batch and streaming jobs."""

from lessontrail.sources.store import Table

# Completed orders per province and day.
ORDER_COUNTS = Table(
    "vip_increment_analysis",
    "province string, dt string, cnt bigint",
    ("province", "dt"),
)

# Users who opened the order page suspiciously often.
FLAGGED_USERS = Table("unpayment_record", "uid string", ("uid",))

# Paying members.
MEMBERS = Table("vip_users", "uid string", ("uid",))

# The next offset to consume, per consumer and topic partition.
OFFSET_LEDGER = Table(
    "topic_offsets",
    "consumer string, topic string, part_id bigint, next_offset bigint",
    ("consumer", "topic", "part_id"),
)
