"""Structured Streaming jobs over topic records.

Every job writes each micro-batch's rows under its own ``batch_id``
partition, replacing that partition if the batch runs again after a
failure, so outputs are exactly once. Spark's checkpoint owns the read
position and any keyed state.
"""
