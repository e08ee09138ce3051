"""A Spark lakehouse for ERP sales documents: ingestion, warehousing, dashboards and forecasts."""

__version__ = "0.1.0"
