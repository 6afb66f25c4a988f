"""Load plans: the jobs that populate the warehouse, each an ordered series of Spark writes."""
