"""Readers and writers at the edges of the job: raw feed, curated lake, warehouse catalog."""
