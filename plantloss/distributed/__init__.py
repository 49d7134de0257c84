"""Ranks, running totals and quantiles that never send a whole table or a hot key through one task."""
