"""Column expressions: derived trip features, predicates and exact measures."""

from .features import (
    average_speed_mph,
    is_weekend,
    pickup_date,
    pickup_day_of_week,
    pickup_hour,
    reporting_time_of_day,
    time_band,
    time_of_day,
    trip_duration_minutes,
)
from .measures import exact_mean, exact_sum, share

__all__ = [
    "average_speed_mph",
    "exact_mean",
    "exact_sum",
    "is_weekend",
    "pickup_date",
    "pickup_day_of_week",
    "pickup_hour",
    "reporting_time_of_day",
    "share",
    "time_band",
    "time_of_day",
    "trip_duration_minutes",
]
