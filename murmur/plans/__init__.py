"""End-to-end jobs and named queries.

Each query function takes a session and the folder holding the input
tables (``<name>.parquet``) and returns a DataFrame; jobs that write (clean
comments, labelling results, the report, the streaming sink) write under the
session's shared checkpoint folder and return what they wrote.
"""
