"""Incremental jobs built on Structured Streaming.

Each call processes the files that have arrived since the last call with the same ``output_dir``,
then stops and returns the table it maintains. Late data is always accepted, so there is no
watermark and state would never expire. State is therefore stored in tables, not in executor memory.
"""
