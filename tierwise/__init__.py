"""Sessions, engagement tiers and usage reports from user event logs, on Apache Spark."""

import sys

from pyspark import cloudpickle

from tierwise.operators.reports import daily_report, weekly_report
from tierwise.operators.sessions import sessionize
from tierwise.operators.totals import label_sessions
from tierwise.rules import TierRule
from tierwise.sources.events import as_events

__all__ = [
    "TierRule",
    "as_events",
    "daily_report",
    "label_sessions",
    "sessionize",
    "weekly_report",
]

# Pickle by value so that the few Python helpers that run on executors are serialized with the task,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
