"""Turn consumer change events into a current-state consumers table with Spark.

The package reads JSON change events, flattens their payloads into typed columns,
keeps the newest change per consumer, checks the data's quality and upserts the
changes into a partitioned table; around that load it offers monitoring, history,
campaign and streaming jobs over the same feed.
"""
