"""Jobs for customer locations and supplier delivery.

Places are matched on trimmed, case-insensitive city and state. A customer is located at every valid point of
each of their addresses, and their distance to a supplier is the minimum over all pairs of their points.
"""
