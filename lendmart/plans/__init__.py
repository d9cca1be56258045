"""Plans: the warehouse's datasets, layer builds, quality reports and the runnable jobs
that read a data folder and return a DataFrame."""
