"""Models trained by aggregating historical data and persisted as sets of tables."""
