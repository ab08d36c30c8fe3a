"""Job defaults. Each can be overridden with a job parameter or the corresponding CLI option."""

from datetime import date

# Fixed so that jobs called without a run date are reproducible. The CLI defaults to today instead.
RUN_DATE = date(2024, 6, 18)

# District assigned to incidents outside the region. It is included in totals but has no chart series.
OUTSIDE_DISTRICT = "Out of Town"

# Districts that get their own column in the forecast pivot table.
LISTED_DISTRICTS = (
    "Brelmoor",
    "Corvath",
    "Dravick",
    "Elvarre",
    "Fennowick",
    "Galdmere",
    "Hulmsend",
    "Isterly",
    "Jorvane",
    "Kestwold",
    OUTSIDE_DISTRICT,
)
