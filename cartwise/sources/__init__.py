"""Reading input tables, storing results atomically, and CSV / JSON exchange."""
