"""DataFrame -> DataFrame operators: lookups, joins, reports, rankings, changes."""
