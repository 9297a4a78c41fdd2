"""Reading landed tables, gating responses and fetching URLs."""
