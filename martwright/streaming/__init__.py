"""Structured Streaming jobs that incrementally update a result table as files arrive.

Each job processes all available input and returns the stored result; with ``poll_seconds`` it keeps
polling instead. The ``output`` directory stores the result in ``table`` and the checkpoint in
``progress``, so rerunning with the same directory resumes the stream. Commits are keyed by
micro-batch ID, which makes replays idempotent.

No job sets a watermark: rows in these feeds can arrive weeks late and must still be counted.
"""
