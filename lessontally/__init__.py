"""Daily lesson-completion reporting on Apache Spark.

The core report counts the lessons completed per active learner per day. ``lesson_report``
returns it as a DataFrame; ``run_report`` also saves, publishes and emails it.
"""

from lessontally.date_range import DateRange
from lessontally.jobs.report_run import Destination, MailSettings, run_report
from lessontally.operators.report import lesson_report
from lessontally.session import build_session
from lessontally.sources.tables import TableFolder

__all__ = [
    "DateRange",
    "Destination",
    "MailSettings",
    "TableFolder",
    "build_session",
    "lesson_report",
    "run_report",
]
