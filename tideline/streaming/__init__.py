"""Structured Streaming pipelines built on the batch operators.

Streams read in arrival order, cut into micro-batches by the source. Every
pipeline keeps its progress in a checkpoint folder, so a stopped query
resumes without lost or doubled input, and every ``foreachBatch`` writer
names its output by epoch, so a replayed micro-batch rewrites the same
files instead of adding to them.
"""
