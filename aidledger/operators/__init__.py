"""DataFrame operators: aggregates, rankings, filters, parsing, keyed merges."""
