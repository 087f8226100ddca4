"""Incremental refresh of the stored entries as late feed rows land."""

from gridform.streaming.refresh import Landing, refresh_entries

__all__ = ["Landing", "refresh_entries"]
