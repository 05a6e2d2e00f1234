"""Reading and writing tables, models, reports and the run log."""
