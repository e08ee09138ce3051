"""Ingestion of fetched JSON documents into the Bronze and Silver layers."""
