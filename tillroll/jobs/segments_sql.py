"""DuckDB SQL equivalents of the segment jobs."""

from tillroll.plans.segments_sql import (
    COHORT_REVENUE,
    LIFECYCLE_SEGMENTS,
    LIFECYCLE_TREND,
    RFM_SUMMARY,
)

RFM_REPORT_JOB = RFM_SUMMARY

COHORT_REVENUE_JOB = COHORT_REVENUE

LIFECYCLE_MAP_JOB = LIFECYCLE_TREND

WIN_BACK_LIST = f"""
SELECT DATE '2017-06-30' AS as_of, user_id, orders, spend, last_date
FROM ({LIFECYCLE_SEGMENTS}) WHERE segment = 'lost'"""
