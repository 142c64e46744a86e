"""fieldscan: crop-health diagnosis of farmers' field reports on Apache Spark.

The library turns raw field reports into diagnoses: it validates the reports,
identifies the crop, joins the weather current at each report's place and time,
scores supported crops (from stored model scores or an MLlib classifier), bands
the confidence into a risk level, writes advice in the farmer's language and sets
reports of unsupported crops aside for later training.  Batch jobs live in
``fieldscan.plans``, streaming jobs in ``fieldscan.streaming``.
"""

__version__ = "0.3.1"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
