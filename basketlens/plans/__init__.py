"""Jobs that connect operators to a run's inputs, stored tables and configuration."""
