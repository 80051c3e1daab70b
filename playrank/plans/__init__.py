"""Query plan patterns that keep a job distributed under key skew: staging, joins and ordering."""
