"""Silver facts, gold marts, scorecards, reports and data-quality jobs."""
