"""The three client reports, their JSON documents and batch processing of logged requests."""
