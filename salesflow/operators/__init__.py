"""DataFrame operators: joins, aggregations, rankings and change handling."""
