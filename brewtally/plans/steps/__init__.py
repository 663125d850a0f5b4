"""Diagnostic jobs that each run a single cleaning step on a full feed.

Use these jobs to debug a published metric by inspecting one step's output: how each raw value is
parsed, which rows pass a filter, or what a lookup matches. They call the same functions that
build the tables.
"""
