"""DataFrame -> DataFrame operators: silver typing, gold aggregates and the
analytics built on silver laps."""
