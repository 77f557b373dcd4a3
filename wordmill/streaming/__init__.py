"""Structured Streaming versions of the jobs.

Every stream keeps its progress in a checkpoint folder under the shared
folder, writes each micro-batch idempotently (a replayed batch overwrites its
own output), and is run here with an
``availableNow`` trigger: it processes what has arrived and stops, and a
later run resumes where the previous one ended.
"""
