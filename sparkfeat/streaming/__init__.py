"""Event-stream operators and Structured Streaming jobs.

The operators in :mod:`sparkfeat.streaming.events` are stateless column logic, so the same code types a
batch table and a streaming DataFrame. :mod:`sparkfeat.streaming.jobs` runs them as restartable
streaming queries with checkpoints and exactly-once outputs.
"""
