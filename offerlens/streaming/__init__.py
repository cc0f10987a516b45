"""Structured Streaming jobs that update campaign tables as events arrive.

Events can arrive days late and must still be counted, so no job sets a watermark. State grows with the
number of people, offers and hours, never with the number of events. Each job checkpoints to its own folder
and, when restarted on that folder, resumes with exactly-once semantics.
"""
