"""Jobs that write: staging appends, cycles, table rebuilds and promotion."""
