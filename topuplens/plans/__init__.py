"""End-to-end jobs: batch KPIs, backfill of a day range, the live stream, and counter export."""
