"""Writers for results: JSON/CSV folders, single ordered files, one dataset per
key, guarded writes, and versioned tables for upserts."""

__all__ = [
    
    
]
