"""Structured Streaming jobs.

Each job takes a streaming DataFrame, an output folder and a checkpoint
folder, runs until the available input is consumed (``availableNow``) and
returns the written result as a batch DataFrame. A restart with the same
checkpoint resumes after the last committed micro-batch.

Event-time state (bursts, minutes) is closed by the watermark, which only
moves with new events: on a finite replay the last bursts stay open until an
event far enough ahead arrives, as a real stream's later traffic does.
"""
