"""Incremental and streaming jobs over landed files.

Sources are file streams over landing folders; every query keeps a
checkpoint under a folder the caller names, so a restart resumes exactly
where the last committed micro-batch ended.
"""
