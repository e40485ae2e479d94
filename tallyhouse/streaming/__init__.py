"""Incrementally update tables from streams of deliveries and landed files.

The `start_*` functions accept any streaming DataFrame with the expected schema and return the running
query. Checkpoints are stored next to the output tables, so restarting with the same directory resumes
the query. No watermarks are set, because deliveries can arrive weeks late and must still be processed.
"""
