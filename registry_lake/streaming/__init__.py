"""Structured Streaming jobs over the lake's call logs.

Events can arrive days late or duplicated, and none may be dropped, so no job uses a watermark.
Instead, each job keeps state that can be merged in any order. Results are therefore independent of
row order and micro-batch boundaries, and a stopped job resumes from the state in its folder.
"""
