"""DuckDB SQL equivalents of the forecast jobs."""

from tillroll.plans.forecasts_sql import FORECAST_VS_PRIOR_YEAR, NEXT_MONTH_FORECAST

NEXT_MONTH_FORECAST_JOB = NEXT_MONTH_FORECAST

ANNUAL_FORECAST_JOB = FORECAST_VS_PRIOR_YEAR
