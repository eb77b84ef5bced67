"""Structured Streaming jobs over landed snapshot files.

Every job keeps its progress in a checkpoint folder and writes in a way that a
replayed micro-batch cannot duplicate: file sinks with their own commit log, or
``foreachBatch`` writers that (re)write a folder named after the batch id.
"""
