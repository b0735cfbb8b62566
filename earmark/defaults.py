"""Default parameters for the built-in queries."""

from datetime import date

from earmark.preparation.sessions import SessionFilter
from earmark.schema import APP_VERSION, AUTHOR, GENRE, GEO, KIDS, PLATFORM

# Date range and geography for filtered runs and extracts.
DEFAULT_FILTER = SessionFilter(
    start_date="2025-02-01", end_date="2025-03-31", geo_id="Орвельск, Вельмария"
)

# Date to reload into the session archive.
RELOAD_DATE = date(2025, 3, 3)

# First and last day of the daily series.
SERIES_START = date(2025, 1, 6)
SERIES_END = date(2025, 4, 27)

# As-of dates for point-in-time user profiles.
PROFILE_DATES = (date(2025, 1, 31), date(2025, 2, 28), date(2025, 3, 31))

# The two four-week periods whose user profiles are compared for drift.
BASELINE_PERIOD = SessionFilter(start_date="2025-03-03", end_date="2025-03-30")
COMPARISON_PERIOD = SessionFilter(start_date="2025-03-31", end_date="2025-04-27")

# Models and backtests train on sessions up to this date and are evaluated on the days after it.
CUTOFF = date(2025, 4, 13)

FAVOURITE_DIMENSIONS = (GEO, AUTHOR, APP_VERSION)
DISTRIBUTION_COLUMNS = (APP_VERSION, GEO, KIDS, AUTHOR, GENRE)
PUBLISHED_DISTRIBUTIONS = (PLATFORM, GENRE)
