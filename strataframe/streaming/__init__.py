"""Streaming jobs that update their results incrementally as source files arrive.

Each job processes the files added since its last run in bounded micro-batches, then returns its
stored result. Rerun it with the same `output_dir` to resume after an interruption or to ingest new
files. No job uses a watermark, so late data is never dropped.
"""
