"""Column expressions shared by the operators; all run inside the JVM."""
from campuslens.functions.categories import is_meal_category, meal_category, spend_category
from campuslens.functions.ids import cohort_of, starts_with_cohort, terms_divisor
from campuslens.functions.money import (cents_to_yuan, div_round_half_away, per_term_cents,
                                        per_term_count)
from campuslens.functions.times import (day_of, day_start, hour_start, in_period, is_log_time,
                                        minute_start, parse_log_time, school_term, truncate_time)

__all__ = [
    "cents_to_yuan", "cohort_of", "day_of", "day_start", "div_round_half_away",
    "hour_start", "in_period", "is_log_time", "is_meal_category",
    "meal_category", "minute_start", "parse_log_time", "per_term_cents",
    "per_term_count", "school_term", "spend_category", "starts_with_cohort",
    "terms_divisor", "truncate_time",
]
