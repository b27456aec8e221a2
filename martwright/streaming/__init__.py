"""Structured Streaming versions of the warehouse jobs.

Each job keeps a stored table up to date and can be stopped and restarted at any point. Late data
is never dropped, because an old order that arrives today must still be counted.
"""
