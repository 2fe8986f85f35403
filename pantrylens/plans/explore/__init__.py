"""Small views of the source tables, for data exploration and as starting points for new reports.

Each isolates one transformation used by the reports, and is written to scale to large, skewed tables.
"""
