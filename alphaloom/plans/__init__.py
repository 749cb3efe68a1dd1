"""Jobs that write output: the five research pipeline stages, and tables maintained incrementally between runs."""
