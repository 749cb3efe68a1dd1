"""Structured Streaming jobs that keep output tables up to date.

Records can arrive over a year late and must still be processed, so no job uses a watermark. Regardless of input
order and batching, each table converges to the result of running the batch operators on the full input.
"""
