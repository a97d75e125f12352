"""Collection plans (which requests to make) and fetching them from executors."""
