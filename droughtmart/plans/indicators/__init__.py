"""Jobs that derive drought, heat and risk indicators from the measures."""

__all__ = []
