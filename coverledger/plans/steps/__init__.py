"""Individual pipeline steps that run in isolation against the tables in a data directory.

Use them to debug an unexpected report value by inspecting intermediate results: a cleaning rule's
output for each raw value, the rows that pass a filter, join matches, or the input to a pivot.
"""
