"""Graph analysis over edge tables with the bigint columns ``src`` and ``dst``."""
