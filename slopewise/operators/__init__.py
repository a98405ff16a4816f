"""DataFrame operations. Features, thresholds and labels are parameters, so the operations work on any table."""
