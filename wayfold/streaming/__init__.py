"""Streaming jobs.

Each job stores its tables and checkpoint under one folder, processes all available data and then
returns. Rerunning on the same folder, after a completed or interrupted run, resumes without data
loss or duplicates. Rows may arrive weeks late, so no job uses a watermark.
"""
