"""Jobs over a folder of source tables, and the daily recommendation run."""
