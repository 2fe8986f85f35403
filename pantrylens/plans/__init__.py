"""The batch jobs. Each takes a session and the source tables, and returns its result as a DataFrame."""
