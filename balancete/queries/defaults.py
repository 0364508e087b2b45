"""Default query parameters, set for the 2024 year-end close.

The values are fixed so that results do not depend on the run date. Plans and jobs take their own
parameters.
"""

from datetime import date

AS_OF = date(2025, 2, 15)
FIRST_YEAR = 2022
LAST_YEAR = 2024
LAST_QUARTER = date(2024, 10, 1)
SEARCH_TERM = "saúde"
