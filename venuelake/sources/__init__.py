"""Readers and writers: landed tables, pages, the topic, day-partitioned snapshots."""
