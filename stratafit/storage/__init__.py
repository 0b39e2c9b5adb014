"""Durable outputs on the cluster's file system: published versions and quarantined rows."""
