"""Building blocks for physical query plans: staging, joins, expansion and ranking."""
