"""Writers: file folders, partitioned folders, versioned snapshots and database tables."""
