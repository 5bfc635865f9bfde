"""Models as DataFrame transformations: staging, marts, reports, upserts, the status feed."""
