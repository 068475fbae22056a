"""stepwise: linear models trained by full-batch gradient descent, and word counts
over batch and streaming text, written as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

- ``sources``   table, CSV, text-file and stream readers
- ``sinks``     table writers, per-batch folders and versioned snapshots
- ``functions`` column expressions: tokens, row ids, vectors, schedules, update rules, losses
- ``operators`` DataFrame-to-DataFrame building blocks: validation, scoring, gradients, training
- ``plans``     complete jobs over named tables, one function per job
- ``streaming`` streaming word counts with checkpointed state
"""

__version__ = "0.1.0"
