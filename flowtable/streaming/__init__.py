"""Structured Streaming building blocks.

This package distinguishes two terms:

* A *micro-batch* (a *delivery* in some API names) is the new input that Spark processes in one trigger.
* A *batch* is a fixed interval of arrival time. Per-batch results never depend on micro-batch boundaries.

Each job stores its checkpoint, state and output under one directory. When restarted with that directory, it resumes
without losing or duplicating rows.
"""
