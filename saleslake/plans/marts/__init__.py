"""Data marts for the order, invoice and quotation dashboards."""
