"""Batch jobs that run the transformations, write and document the results, and report a status.

Jobs are idempotent: rerunning one, even after an interruption, never loses or duplicates rows.
"""
