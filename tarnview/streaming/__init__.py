"""Building blocks for streaming jobs with any schema and key.

A job consists of a source, a checkpoint and a sink. A sink is any idempotent function of a
micro-batch and its `Batch`: replaying the same batch has no further effect.
"""
