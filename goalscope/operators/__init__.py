"""DataFrame-in, DataFrame-out operators over goal snapshots and rosters."""
