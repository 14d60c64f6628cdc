"""Behavior event schema and the related constants shared by all jobs."""

# Event fields and their types, in log line order.
EVENT_FIELDS = {
    "uid": "string",
    "username": "string",
    "gender": "string",
    "level": "int",
    "is_vip": "int",
    "os": "string",
    "channel": "string",
    "net_config": "string",
    "ip": "string",
    "phone": "string",
    "video_id": "string",
    "video_length": "int",
    "start_video_time": "bigint",
    "end_video_time": "bigint",
    "version": "string",
    "event_key": "string",
    "event_time": "bigint",
}
NUMERIC_FIELDS = tuple(
    name for name, dtype in EVENT_FIELDS.items() if dtype != "string"
)

# Records with the same key describe the same event, even if their other columns differ.
EVENT_KEY_COLUMNS = ("uid", "event_key", "event_time")
EVENT_DETAIL_COLUMNS = tuple(
    name for name in EVENT_FIELDS if name not in EVENT_KEY_COLUMNS
)

# The event table adds the partition column dt, a day in yyyyMMdd format.
EVENT_COLUMNS = (*EVENT_FIELDS, "dt")
EVENT_SCHEMA = (
    ", ".join(f"{name} {dtype}" for name, dtype in EVENT_FIELDS.items()) + ", dt string"
)

MESSAGE_SCHEMA = "topic string, part_id bigint, msg_offset bigint, append_time timestamp, line string"
BEHAVIOR_TOPIC = "user_behavior"

VIDEO_SCHEMA = "video_id string, course_id bigint, lesson_no int, true_length int"

# Values of event_key.
SIGN_UP = "signUp"
START_VIDEO = "startVideo"
END_VIDEO = "endVideo"
START_QUIZ = "startQuiz"
SUBMIT_QUIZ = "submitQuiz"
ENTER_ORDER_PAGE = "enterOrderPage"
COMPLETE_ORDER = "completeOrder"

# Event times are epoch seconds; anything longer than ten digits is in another unit.
MAX_EPOCH_SECOND = 9_999_999_999
