"""Column expressions used across the jobs."""

from cabcast.functions.calendar import (
    PERIODS_OF_DAY, calendar_columns, day_index, day_key, hour_bucket, hour_index,
    hour_key, parse_datetime_text, parse_day_month_year, parse_hour_key, period_of_day,
    weekday0,
)
from cabcast.functions.numeric import (
    clean_prediction, fill_value, haversine_km, indicator, is_missing, linear_combination,
    log1p_col, nan_to_null, parse_decimal_text, sigma_bins,
)

__all__ = [
    "PERIODS_OF_DAY", "calendar_columns", "day_index", "day_key", "hour_bucket",
    "hour_index", "hour_key", "parse_datetime_text", "parse_day_month_year",
    "parse_hour_key", "period_of_day", "weekday0", "clean_prediction", "fill_value",
    "haversine_km", "indicator", "is_missing", "linear_combination", "log1p_col",
    "nan_to_null", "parse_decimal_text", "sigma_bins",
]
