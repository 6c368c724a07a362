"""Incremental versions of the topic jobs on Structured Streaming.

Each job reads the results topic from the earliest offset, keeps its
progress (and any running state) in a checkpoint folder, and can be stopped
and restarted without losing or repeating messages.  ``run_available``
processes everything present and stops, which suits scheduled runs.
"""
