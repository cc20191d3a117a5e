"""Jobs: each function reads the input tables from a data folder and returns the job's result."""
