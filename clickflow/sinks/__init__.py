"""Writers: result tables, keyed replacement, text and topic exports."""
