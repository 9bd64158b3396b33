"""Structured Streaming jobs: the consumer, its sinks, and stream monitors.

Every stream job takes its source DataFrame and its output and checkpoint
locations as arguments.  Each query gets its own checkpoint folder so that
a restart resumes from its stored offsets and state.
"""
