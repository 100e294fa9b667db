"""Structured Streaming jobs that update tables incrementally.

Records can arrive days late and must not be dropped, so no watermarks are used. By default, each job processes
all available input and returns its table; rerunning with the same `out` processes only new data. Set `every` to
a trigger interval, such as "1 minute", to keep the job running instead.
"""
