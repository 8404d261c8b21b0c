"""Find the job of a query by name."""

from petalcast.jobs import find as job

__all__ = ["job"]
