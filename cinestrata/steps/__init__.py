"""Individual load steps exposed as queries, for tracing unexpected values back to their source."""
