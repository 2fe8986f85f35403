"""Jobs that combine customer data from the other domains."""
