"""radarline: weekly fleet speeding reports and fleet analytics on Apache Spark.

The library turns tracker speeding episodes, driver-key sessions, vehicle
deployment history and a site contact table into the weekly speeding report
(detail, rankings, recipient lists and outgoing message rows) and a set of
audits and multi-week analyses, all as DataFrame plans that cover every site
in one pass.
"""

from radarline.config import DEFAULT_AS_OF, ReportConfig

__all__ = ["DEFAULT_AS_OF", "ReportConfig"]
