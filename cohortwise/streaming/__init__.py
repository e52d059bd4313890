"""Streaming and incremental jobs over the arriving event log.

Every job reads arrival-ordered files with Structured Streaming and writes each
micro-batch's output into its own batch_id=N folder of a table below a shared
state folder.  A batch replayed after a failure overwrites its own folder, and
the stream checkpoint records which input files are done, so a stop and
restart at any point neither loses nor duplicates rows.
"""
