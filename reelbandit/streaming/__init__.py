"""Structured Streaming jobs of the feedback loop.

Each job reads raw tables as file streams, keeps its progress in a
checkpoint under the cluster's shared folder and writes to an append-only
sink, so a restarted query neither loses nor repeats rows.
"""
