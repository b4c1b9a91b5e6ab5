"""Sources and sinks: stored search pages, landing folders, CSV snapshots and tables."""
