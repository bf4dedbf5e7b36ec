"""Execution utilities: shared temporary storage, result reuse, size estimation and skew handling."""
