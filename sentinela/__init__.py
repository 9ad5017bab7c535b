"""Surveillance analytics for disease-notification files on Spark.

The package selects the notifications of a region from national yearly
files, enriches them, estimates the national reporting-delay curve that
nowcasting needs, and audits files, archives and layouts, all as
DataFrame jobs that scale out with the data.
"""

__version__ = "0.1.0"
