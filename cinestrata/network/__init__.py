"""The co-star network, in which two stars are neighbours if they share a title."""
