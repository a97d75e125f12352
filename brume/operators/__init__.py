"""DataFrame operators: cleaning, dimensions, facts, reports and request logs."""
