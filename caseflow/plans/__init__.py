"""Query plans over a folder of feed tables, in batch (``batch``) and as streams (``streams``)."""
