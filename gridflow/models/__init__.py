"""Machine learning models of load, news and meter behaviour, built on MLlib and SQL aggregates."""
