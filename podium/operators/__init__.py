"""DataFrame operators: cleaning, validation, aggregation, profiling and topic audits."""
