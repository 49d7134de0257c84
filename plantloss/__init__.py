"""Manufacturing cost leakage analysis on Apache Spark.

Four main datasets are passed between modules:

* Runs: one row per recorded production run (``schemas.FACT_PRODUCTION``).
* Priced runs: runs with their leakage, the cost above standard (``operators.leakage``).
* Scored runs: priced runs with a priority score and level (``operators.priority``).
* Impacts: the direct and indirect loss of each run (``operators.cascade``).
"""

from plantloss.config import (
    CascadeModel,
    CascadeRule,
    Improvements,
    Rates,
    Recovery,
    Scoring,
    Settings,
)

__all__ = [
    "CascadeModel",
    "CascadeRule",
    "Improvements",
    "Rates",
    "Recovery",
    "Scoring",
    "Settings",
]
__version__ = "0.1.0"
