"""Table operators: preparation, splitting, profiling, metrics and scoring."""
