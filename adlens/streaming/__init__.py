"""Structured Streaming versions of the region reports, user tag weights and visits."""

__all__ = [
    
    
]
