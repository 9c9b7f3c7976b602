"""Incremental jobs on Structured Streaming.

The inputs are read as file streams; progress is saved in a checkpoint
folder, so a stopped job resumes where it left off. Results are written by
``foreachBatch`` into folders keyed by the micro-batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""
