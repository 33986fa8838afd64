"""Reusable DataFrame transformations that are independent of any particular data mart.

All operators handle data skew, so the rows of a hot key are not concentrated in a single task.
"""
