"""Batch jobs. Each processes all its days in one pass, validates before writing, and is safe to rerun."""
