"""Default dates for reports and jobs."""

from datetime import date, datetime

# The two years covered by the order log and the export, and the date both were extracted.
LOG_START = date(2016, 1, 1)
LOG_END = date(2017, 12, 31)
EXPORTED_ON = date(2019, 8, 22)

# The month to forecast from the previous month, and the date range of the lifecycle map.
FORECAST_MONTH = date(2017, 5, 1)
LIFECYCLE_START = date(2017, 1, 1)
LIFECYCLE_END = date(2017, 6, 30)

# The archive's date range. The new buyer report covers its last three years, and the plan covers the following year.
ARCHIVE_START = date(2013, 1, 1)
ARCHIVE_END = date(2018, 12, 31)
NEW_BUYER_START = date(2016, 1, 1)
NEW_BUYER_MONTHS = 36
PLAN_YEAR = 2019

# The as-of timestamp for the travel agency's quarterly load.
TRAVEL_AS_OF = datetime(2018, 4, 1)
