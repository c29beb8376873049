"""Structured Streaming jobs: sync steps applied to batches as they arrive.

Every stream runs with a checkpoint in the shared checkpoint folder, so a
restarted query resumes where it stopped.  Sinks either commit files through
Spark's file sink log (exactly once) or merge each micro-batch into a
versioned table keyed by batch id (idempotent on replay).  Stale deletion is
never run per micro-batch: a micro-batch is not a full snapshot.
"""
