"""Statistical models fitted on production runs to explain and predict losses."""
