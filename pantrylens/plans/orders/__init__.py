"""Order jobs: customers' most expensive line items and their spend on urgent orders."""

# Default order priority and market segment filters for the order jobs.
URGENT_PRIORITY = "1-URGENT"
AUTOMOBILE = "AUTOMOBILE"
