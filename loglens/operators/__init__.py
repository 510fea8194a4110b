"""DataFrame -> DataFrame building blocks; each keeps its work inside Spark's planner."""
