"""DataFrame -> DataFrame operators of the change feed, matching and reporting."""
