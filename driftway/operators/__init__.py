"""DataFrame-to-DataFrame operators: routing, lifecycle, profiling, evolution, reports."""
