"""Models for imputing missing catalogue values and finding patterns, trained and scored on Spark."""
