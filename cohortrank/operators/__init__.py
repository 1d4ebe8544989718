"""DataFrame -> DataFrame operators of the scoring, ranking and audit jobs."""
