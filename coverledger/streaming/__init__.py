"""Structured Streaming jobs that incrementally update tables as files and rows arrive.

Each job takes streaming DataFrames and an output directory, which also holds its checkpoint. It
processes the available data and returns, or keeps running if given a trigger interval. Corrections
can arrive months late, so no job sets a watermark or drops late data.
"""
