"""Structured Streaming jobs: the feed and received documents read as streams.

Each job reads a folder of arriving Parquet files with an explicit schema,
processes every micro-batch with ``foreachBatch`` into a change store, and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off.  Micro-batch writers are idempotent (anti-joins against what is
already written, batch ids recorded in the run log), which makes a replayed
batch harmless.  ``trigger(availableNow=True)`` drains what has arrived and
stops; a long-running deployment uses a processing-time trigger instead.
"""
