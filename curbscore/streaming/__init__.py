"""Streaming jobs that incrementally update stored tables as input files arrive.

Each job processes the available input, stops and returns its table; with a ``poll_interval`` it
runs continuously. Rerunning a job with the same ``output`` resumes from its checkpoint. Results
are independent of batch boundaries, arrival order and restarts.
"""
