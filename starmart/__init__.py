"""starmart: retail star-schema cleaning, reporting, forecasting and segmentation on Spark.

The library is a set of DataFrame -> DataFrame operators (``starmart.operators``),
Column helpers (``starmart.functions``), readers and writers (``starmart.sources``),
end-to-end batch jobs (``starmart.plans``) and streaming jobs (``starmart.streaming``).
Every job takes the folder holding the raw tables as an argument.
"""

__version__ = "0.1.0"
