"""Jobs that export data to other systems."""

__all__ = []
