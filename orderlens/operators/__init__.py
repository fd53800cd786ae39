"""DataFrame-to-DataFrame operators: cleaning, joins, reports, checks and ranking."""
