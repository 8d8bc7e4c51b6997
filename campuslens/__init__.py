"""Campus behaviour analytics on Spark.

Campus-card payments, library loans and library gate swipes are cleaned,
merged into events and summarised per student; students are clustered by
spending level, daily routine and study intensity; association rules are
mined between borrowed books, subjects and behaviours; and leaderboards and
student profiles are produced.  Every operator is a function from DataFrames
to a DataFrame, so a chain of them is one Catalyst plan.
"""

__version__ = "0.1.0"
