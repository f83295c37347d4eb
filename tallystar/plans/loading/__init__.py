"""Jobs that load and update the warehouse."""
