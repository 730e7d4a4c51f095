"""DataFrame-in, DataFrame-out operators: touches, merges, identity, joins."""
