"""The batch jobs.

Each takes a session and the folder of the input tables, and returns its result as a DataFrame. A
job that stores its result takes the location as ``output``; without one it writes to scratch space,
which makes the call a dry run.
"""
