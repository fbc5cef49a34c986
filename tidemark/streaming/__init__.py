"""Structured Streaming forms of the jobs: the same decoding and rules, with checkpointed state.

Each job takes a change-log source (a folder of landed log files, or a
topic) and appends to a folder sink, one sub-folder per micro-batch
attempt; a replayed batch adds a second copy and never rewrites the first.
Delivery is at least once; readers keep the first copy of each record by
``seq``.
"""
