"""Generic DataFrame operators: event ordering, current state, timelines, checks, metrics."""
