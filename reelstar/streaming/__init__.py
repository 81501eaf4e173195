"""Structured Streaming jobs that keep warehouse tables up to date.

Data can arrive a year late and must still be processed, so none of these jobs uses a watermark.
"""
