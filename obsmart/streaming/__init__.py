"""Structured Streaming jobs.

Both jobs use a micro-batch only to learn what arrived, then re-read whole
feed-days or runs with batch reads, so they keep no unbounded streaming state
and their result does not depend on how arrivals are split into batches.
A checkpoint folder makes a restarted query resume where it stopped; every
batch writes idempotently (whole partitions or its own batch folder), so a
replayed batch repeats no work.
"""
