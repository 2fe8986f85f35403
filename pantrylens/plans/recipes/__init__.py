"""Food preference and recipe jobs: suggestions, the tag catalogue and recipe similarity."""
