"""Graph algorithms for networks in which nodes are neighbours if they share a group."""
