"""Default dates for snapshot queries."""

FIRST_LOADED_DAY = "20190218"
TRAINING_CUTOFF = "20190331"
REPORT_DAY = "20190413"
LAST_LOADED_DAY = "20190414"
LAST_UPLOAD_DAY = "20190430"
