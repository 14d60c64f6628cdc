"""Readers and writers: day-partitioned tables, text files, the message topic and result stores."""
