"""Reports on the catalogue's titles, genres and people, and on the weekly chart."""
