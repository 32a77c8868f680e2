"""Writers: timestamped snapshots, publication to object storage, warehouse tables."""
