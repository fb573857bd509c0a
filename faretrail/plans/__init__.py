"""Jobs that compose the operators: the bronze, silver and gold layers and the runnable jobs."""
