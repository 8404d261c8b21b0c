"""Structured Streaming jobs over landing folders of recorded API responses.

Common shape: ``readStream`` over a folder of Parquet files, ``trigger(availableNow=True)`` (or a
processing-time trigger), and a ``foreachBatch`` handler that

1. writes the micro-batch's raw rows under ``raw/<key>=<value>/batch_id=<id>`` (a replay rewrites
   exactly its own folders, so restarts neither lose nor duplicate rows),
2. recomputes every day or month the batch touched, in full, from all raw rows seen so far for
   those keys (only their folders are listed, so a batch's cost does not grow with history), and
3. writes a per-batch *decision* table naming the run or fetch now current for each touched key.

Readers join the landed data with the latest decision per key, so a key can be replaced (or
emptied) by a later batch without deleting anything, and arrival order does not matter.

Land every file under a new name: the file source remembers names it has read and ignores a
file rewritten in place.  To restate a period, land the new responses as new files (they win by
fetch time) or rerun the batch job for it.
"""
