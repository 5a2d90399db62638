"""Tables maintained incrementally with Structured Streaming.

Late rows are never dropped, and results do not depend on replays, arrival order, batch boundaries
or restarts: each micro-batch commits exactly once, using its batch ID as the commit number.
"""
