"""DataFrame -> DataFrame operators: staging, event-log reductions, skew-safe
sequencing, marts, incremental refresh and data-quality checks."""
