"""The star schema: staging, two dimension tables, two fact tables and their data quality assertions."""
