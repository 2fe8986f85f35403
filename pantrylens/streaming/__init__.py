"""Structured Streaming jobs that incrementally update a table as rows arrive.

Each job processes the available input, updates ``<output>/table`` and returns it. Rerunning with the same
``output`` resumes from the checkpoint. No job uses a watermark, so late data is never dropped.

Use :func:`pantrylens.sources.upserts.read_current` to read a table while its job is running.
"""
