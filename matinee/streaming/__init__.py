"""Streaming jobs. Each stores its tables and checkpoints under ``output_dir`` and returns the current result.

When rerun with the same folder, a job resumes from its checkpoint and processes new files exactly once.
Results are independent of arrival order and micro-batch boundaries. To guarantee this, no watermark is set:
duplicate and late events are handled whenever they arrive, at the cost of on-disk state that grows with the
number of events.
"""
