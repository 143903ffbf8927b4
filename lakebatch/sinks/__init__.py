"""Writers for the partitioned raw zone and for report folders."""
