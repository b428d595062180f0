"""The batch load: bronze, silver and gold stages, and the refresh that runs them in order."""
