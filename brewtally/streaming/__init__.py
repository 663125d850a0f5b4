"""Streaming jobs that update tables incrementally as feed files arrive.

Rows can arrive months late and must still be counted, so no watermarks are used. Most streams
keep their state in their output table, and each micro-batch writes only the rows it changes.
Rerunning a job with the same destination resumes from its checkpoint.
"""
