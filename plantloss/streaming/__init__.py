"""Tables maintained incrementally by Structured Streaming as runs and feed messages arrive.

Runs can arrive months late and must still be included, so no stream uses a watermark. Results do not
depend on arrival order, micro-batch boundaries or restarts.
"""
