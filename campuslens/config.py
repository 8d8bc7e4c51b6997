"""Fixed vocabularies and defaults of the campus logs.

The payment descriptions are matched exactly (case and spaces count), as the
card system writes them.
"""

from __future__ import annotations

import datetime as _dt

# Payment descriptions written by the card system, by spending kind.
MEAL = "餐费支出"
WATER = ("用水支出", "购冷水支出", "购热水支出")
SHOPPING = "商场购物"
SHOWER = "淋浴支出"
MEDICAL = "医疗支出"

# Spending categories, in report order.
BREAKFAST = "breakfast"
LUNCH = "lunch"
DINNER = "dinner"
IRREGULAR_MEAL = "irregular_meal"
MEAL_CATEGORIES = (BREAKFAST, LUNCH, DINNER, IRREGULAR_MEAL)
CATEGORIES = MEAL_CATEGORIES + ("water", "shopping", "shower", "medical", "other")

# Meal windows by hour of day, both ends included; other hours are irregular meals.
MEAL_HOURS = {BREAKFAST: (5, 9), LUNCH: (10, 15), DINNER: (16, 22)}

# Analysis periods, both end days included.
PAYMENT_PERIOD = (_dt.date(2013, 9, 1), _dt.date(2018, 1, 20))
LIBRARY_PERIOD = (_dt.date(2015, 9, 1), _dt.date(2019, 1, 20))

# Undergraduate cohorts (enrolment years) that the analyses cover.
ANALYSED_COHORTS = (2013, 2014, 2015, 2016, 2017, 2018)

# Loan term that lies after the study period.
EXCLUDED_LOAN_TERMS = ("2018-2019-02",)

# Number of school terms each cohort was observed in the payment log
# (autumn 2013 to autumn 2017) and in the loan and gate logs (autumn 2015 to
# autumn 2018).  Unlisted cohorts and malformed ids divide by 1.
PAYMENT_TERMS_BY_COHORT = {2013: 8, 2014: 7, 2015: 5, 2016: 3, 2017: 1}
STUDY_TERMS_BY_COHORT = {2013: 4, 2014: 6, 2015: 7, 2016: 5, 2017: 3, 2018: 1}

# Loan terms loaded into the partitioned loan table.
LOAN_TERMS = (
    "2015-2016-01", "2015-2016-02", "2016-2017-01", "2016-2017-02",
    "2017-2018-01", "2017-2018-02", "2018-2019-01", "2018-2019-02",
)

# Prefixes that keep the three clusterings apart in behaviour baskets.
BEHAVIOUR_PREFIXES = {"spend_cluster": "2", "routine_cluster": "3", "study_cluster": "4"}


def terms_observed(cohort: int, first_autumn: int, last_autumn: int, degree_terms: int = 8) -> int:
    """Terms of an eight-term degree that fall inside an observation period.

    Terms are numbered 2*year for the autumn term and 2*year + 1 for the
    spring after it.  A cohort enrolled in autumn ``cohort`` studies terms
    2*cohort .. 2*cohort + degree_terms - 1.  The result is below 1 when the
    cohort was never observed.
    """
    first, last = 2 * first_autumn, 2 * last_autumn
    return min(2 * cohort + degree_terms - 1, last) - max(2 * cohort, first) + 1
